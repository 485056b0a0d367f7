"""Named jobs over a folder of feed tables: each takes (spark, tables_dir, **params).

Reference SQL beside a job states what it returns in plain DuckDB SQL over the
same tables (registered as views under their table names); the tests compare
the Spark job with it.
"""
