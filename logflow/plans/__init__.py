"""The registered jobs.

Each job is a function ``job(spark, tables_dir)`` that reads the Parquet
tables it needs from ``tables_dir`` (one ``<name>.parquet`` per table) and
returns a DataFrame.  Jobs that write (exports, ingests, streams) write under
a fresh folder of the session's work root and return what they wrote, read
back.  Where a job's result can be stated in SQL, the module holds that SQL
for DuckDB as a constant beside the job; the tests compare the two.
"""
