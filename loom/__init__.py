"""loom: log, text and table analytics on Spark DataFrames and Structured Streaming.

Sub-packages:

- ``functions``: Column-level building blocks (tokenizers, audit-line fields, CSV fields).
- ``operators``: DataFrame-to-DataFrame steps (windows, leaders, tagging, summaries).
- ``sources``: topics, line files, reports and keyed tables.
- ``streaming``: micro-batch helpers and the long-running stream jobs.
- ``plans``: end-to-end jobs over a folder of tables, one function per job.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
