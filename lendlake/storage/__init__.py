"""Write and maintain partitioned Parquet tables using Spark's built-in writers."""
