"""End-to-end jobs. Each public job takes ``(spark, base_dir)``, where ``base_dir`` is a
folder holding the input tables as ``<name>.parquet``, and returns a DataFrame."""
