"""Named jobs: each takes a SparkSession and the folder holding the tables.

Every job reads its input tables from ``data_dir`` and returns its result as
a DataFrame (lazy where possible).  Jobs that must persist something (model
artifacts, keyed tables, quarantines) write below the shared work folder
named by ``spark.checkpoint.dir``.
"""
