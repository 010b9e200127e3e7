"""Built-in reports over a directory of Parquet tables, and the jobs that publish results."""
