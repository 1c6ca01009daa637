"""Named jobs.  Each public function takes ``(spark, data_dir)`` — the folder
holding the landing tables as Parquet — and returns the query's DataFrame."""
