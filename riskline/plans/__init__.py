"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the tables below
``data_dir`` and returns a DataFrame. SQL constants beside a job state the same
result in plain SQL (DuckDB dialect, tables registered as views) and serve as
its test oracle."""
