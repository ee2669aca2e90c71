"""strata: a Spark-native bronze / silver / gold warehouse toolkit.

The package turns raw paged JSON records into a typed, cleansed star schema
with DataFrame operators only:

* ``functions``  column expressions: safe parsing, text cleansing, keys, rounding
* ``sources``    raw page handling, landing, and a versioned Parquet table store
* ``operators``  typing, quality rules, deduplication, SCD1 merges, star schema,
                 summaries and profiling, each a DataFrame -> DataFrame function
* ``plans``      the property-sales preset: the jobs a data team runs, each a
                 function of ``(spark, tables_dir)``
* ``streaming``  Structured Streaming forms of landing, merging and counting
"""

__version__ = "0.1.0"
