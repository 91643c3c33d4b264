"""Named queries over a folder of Parquet tables. Each takes (spark, tables_dir).

A query that runs a file-based job first exports its tables in the job's input format, and directs
the job's output to a scratch folder.

Where a query can be expressed in SQL, a constant next to it holds the reference implementation, in
DuckDB's dialect and referring to the tables by name. The reference SQL is written for clarity,
shares no code with the Spark job, and provides the expected results in the tests.
"""
