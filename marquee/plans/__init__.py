"""End-to-end jobs. Each is a function of ``(spark, data_dir)`` returning a DataFrame,
where ``data_dir`` holds the service's tables as ``<name>.parquet``."""
