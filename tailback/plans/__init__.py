"""Entry points for every job and report: ``plan(spark, data_dir)`` returns a DataFrame.

A plan runs the library against a dataset directory with the standard ``settings``. Any output is
written to a new directory under ``spark.checkpoint.dir``, so the dataset is never modified.
"""
