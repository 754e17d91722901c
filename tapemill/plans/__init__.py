"""Predefined queries over a directory of market datasets, as functions of ``(spark, data_dir)``.

A plan connects datasets to operators, jobs or streams and returns a DataFrame. Plans never modify their
input; those that write use a new directory under ``spark.checkpoint.dir``. Each plan module has a
matching ``*_sql`` module with reference queries in DuckDB SQL, and the tests compare their results.
"""
