"""Entry points for every job and analysis, each taking a SparkSession and a directory of source tables.

The directory (``sf_dir``) contains the Parquet tables described by ``dataset.Dataset``. Jobs that write
tables use a temporary lake, so each function can be run independently and repeatedly.
"""
