"""Complete jobs.

Every public function here takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` (``<data_dir>/<table>.parquet``), and returns its result
as a DataFrame.  Jobs that publish tables also take ``out_dir``; without it they
write to a fresh folder under the session's working folder.
"""
