"""Predefined jobs and reports, each taking a SparkSession and a directory of input tables.

They run against the deployment defined in `scenario`. Jobs that write use their own copy of the
state under `spark.checkpoint.dir` and never modify the input tables.
"""
