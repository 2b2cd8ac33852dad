"""Reports on readings, loads and runs.

Each report is a function that takes DataFrames. The corresponding ``<name>_query(spark, data_dir)``
wrapper runs it on the tables in a data directory.
"""
