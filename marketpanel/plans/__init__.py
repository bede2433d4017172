"""End-to-end jobs over a folder of landed tables.

Each job takes a Spark session and the folder holding the landed Parquet
tables, builds its plan from the operators and returns the result
DataFrame.  Jobs that store tables write them under the session's shared
folder (``spark.checkpoint.dir``) and return what they read back.
"""
