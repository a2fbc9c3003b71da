"""meteolake: batch and streaming Spark jobs for hourly weather forecasts.

Hourly readings of 22 measures (a base value and the same hour's forecasts
issued 1 to 7 days earlier) arrive per station as API response blocks, rows of
a relational table and CSV files in a raw zone.  The jobs in this package
decode, clean, de-duplicate and union them into a typed trusted zone, and
compute daily means, city comparisons and forecast-skill reports from it.

Layout:
    schema      measure names, families and the fixed column lists
    functions   Column -> Column helpers (parsing, time, exact rounding)
    operators   DataFrame -> DataFrame transformations
    sources     readers (Parquet tables, raw CSV zone, JDBC, forecast API)
    sinks       writers (CSV by day, Parquet zones, JDBC tables)
    plans       end-to-end jobs composed from the above
    streaming   Structured Streaming versions of the incremental jobs
    queries     one function per named query, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
