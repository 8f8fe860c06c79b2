"""The workloads, each a chain of lazy DataFrame steps plus jobs over a table folder.

Jobs take ``(spark, folder)`` where ``folder`` holds one Parquet file per landed table,
and return a DataFrame.  Each module also carries DuckDB SQL stating what some of its
jobs return, used by the tests as an independent check.
"""
