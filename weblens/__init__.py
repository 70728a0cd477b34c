"""weblens: web access-log analytics on Spark.

The library turns raw access-log lines and a raw host-to-country lookup into
per-country and per-URL reports, data-quality checks, approximate summaries,
incremental and streaming variants, and simple learned host labels.

Layout:

* ``weblens.functions`` - Column expressions (tokenising log lines, cleaning
  lookup fields, parsing Common/Combined Log Format).
* ``weblens.sources`` - reading raw text lines and line tables, writing and
  reading headerless tab-separated reports, versioned stored tables.
* ``weblens.operators`` - DataFrame -> DataFrame building blocks (joins,
  aggregations, orderings, approximate summaries, quality checks).
* ``weblens.plans`` - the reports and analyses composed from the operators,
  each also available as ``job(spark, tables_dir)`` over a folder of tables.
* ``weblens.streaming`` - Structured Streaming versions that keep results
  current while log lines arrive.
"""

__version__ = "0.1.0"
