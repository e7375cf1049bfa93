"""Predefined jobs for the property, shopper and flower datasets.

Each job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that also write tables
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a job can be expressed in SQL, the accompanying ``<JOB>_SQL`` constant holds an equivalent DuckDB query over
views named after the datasets. The tests use it as an independent reference implementation to verify the job.
"""
