"""Predefined jobs: each function takes a SparkSession and an input folder and returns a DataFrame.

Jobs that write intermediate tables or fitted state also take an `output` folder, which defaults to
a new folder under `spark.checkpoint.dir`. The files in `sql/` provide equivalent DuckDB queries
for cross-checking many of the results.
"""
