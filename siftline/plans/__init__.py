"""Named queries. Each takes a Spark session and a directory of tables, and returns a DataFrame.

They wire the tables to the operators and jobs. Intermediate job output goes to a scratch directory
under ``spark.checkpoint.dir``; to keep it, call the job directly with your own output paths.
"""
