"""Batch jobs. Each takes a SparkSession and its sources and returns a DataFrame.

`source` is a directory of tables or a `Sources` instance. Jobs that write tables take an `output`
directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""
