"""The property-sales preset and the jobs built from it.

Every public job here is a function of ``(spark, tables_dir)`` that reads the
warehouse tables stored as ``<tables_dir>/<name>.parquet`` and returns a
DataFrame; jobs that publish tables write them under the session's checkpoint
folder and return what they read back.
"""
