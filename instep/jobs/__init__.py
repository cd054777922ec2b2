"""Built-in jobs for a CRM source with accounts, stock levels, policies and tickets.

Every job takes a SparkSession and the directory of source Parquet tables, and returns a DataFrame. Jobs
that write tables use their own scratch warehouse, so they can be rerun or run concurrently. Each
``*_sql`` module defines the expected results of the corresponding jobs in DuckDB SQL, for use in tests.
"""
