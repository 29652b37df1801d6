"""Batch jobs, organized into one package per topic.

Each job has two entry points. The verb-named function takes DataFrames and paths, for use as a
library. The noun-named function is a query with the signature `(spark, data_dir)`: it runs the job
on the input tables in `data_dir` and returns the result. Queries that write data take an optional
`output`, which defaults to a scratch directory that exists until the application ends.

By convention, a `lines` parameter takes raw feed lines. An `accepted` parameter takes validated
lines, either directly from `get_accepted_lines` or from the table written by `load_feed`.

Each `.sql` file next to the code defines the expected result of the same-named query in DuckDB SQL.
"""
