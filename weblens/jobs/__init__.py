"""Jobs over a folder of landed tables.

Each job is ``job(spark, tables_dir) -> DataFrame`` and reads the Parquet
line tables ``access_log`` (log_file, byte_offset, line), ``host_lookup``
(list_file, line) and ``log_files`` (the delivery manifest) from
``tables_dir``.  Jobs whose result can be stated in SQL carry it beside
them as ``<NAME>_SQL``: a DuckDB statement over views of the same names,
used by the tests as an independent check.
"""
