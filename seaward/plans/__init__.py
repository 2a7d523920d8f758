"""Jobs over a folder of stored tables.

Each public function takes ``(spark, tables_dir)`` plus keyword parameters, reads the
tables it needs with their declared schemas and returns the result DataFrame.  Jobs
that store results write them under the session's shared checkpoint folder or a target
the caller names.  Where a job's result can be stated in SQL, the SQL sits beside it
as a module constant, written for DuckDB over views named after the tables.
"""
