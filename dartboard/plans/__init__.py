"""Named batch jobs.

Every job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds the
service's tables as ``<name>.parquet``, and returns a lazy DataFrame.  Jobs
that must leave a table behind write it under ``out_dir`` (default: the
session's ``spark.checkpoint.dir``) and return the written table.
"""
