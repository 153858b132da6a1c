"""Prebuilt jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that also write files take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each module `NAME` has a companion `NAME_sql` with the DuckDB reference queries used by the tests.
"""
