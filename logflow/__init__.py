"""logflow: log analytics and data movement on Spark DataFrames.

The package turns raw text lines (login logs with Chinese timestamps, comma or
space delimited files, GBK CSV bytes, chat messages) and wide-column cell tables
into typed DataFrames, and runs the reports, exports and streaming counts built
on them.  Every operator is a function from DataFrame to DataFrame built from
Spark column expressions, so Catalyst keeps filters, projections and partial
aggregation inside the JVM.

Subpackages:

- ``functions``: column expressions (field splitting, trimming, date parsing, ...)
- ``sources``: readers for text folders, login logs, GBK lines, messages, cells,
  JDBC and catalog tables
- ``sinks``: text, JDBC, catalog and cell writers
- ``operators``: joins, aggregations, sessions, components, word counts
- ``streaming``: Structured Streaming jobs over message topics and log folders
- ``plans``: the registered jobs, each a function of ``(spark, tables_dir)``
"""

__all__ = ["functions", "sources", "sinks", "operators", "streaming", "plans"]
