"""Batch jobs, grouped by domain.

A *job* is a function of ``(spark, data_dir)`` that reads input tables and returns a DataFrame. Jobs that persist
tables also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The logic lives in
the DataFrame transformations next to each job, which can be reused on any DataFrame with the same schema.

A ``.sql`` file next to a job is its reference implementation in DuckDB SQL, and the tests compare the two results.
"""
