"""Sources and sinks: topics, line files, single-file reports and keyed tables."""
