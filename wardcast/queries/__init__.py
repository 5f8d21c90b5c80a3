"""Predefined queries with default settings. Each takes a SparkSession and the source table directory.

Queries write any output to a new directory under ``spark.checkpoint.dir``. To customize the output path
or settings, call the job in ``wardcast.plans`` or ``wardcast.streaming`` instead. Each module has a
NAME_sql counterpart with equivalent DuckDB SQL, where SQL can express the query; the tests compare the two.
"""
