"""Table storage: Parquet folders on any Spark-supported file system, and their catalog entries."""
