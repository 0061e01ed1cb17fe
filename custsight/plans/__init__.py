"""End-to-end jobs.  Each takes ``(spark, base)`` where ``base`` is the folder
holding the input tables as ``<name>.parquet``, and returns a DataFrame."""
