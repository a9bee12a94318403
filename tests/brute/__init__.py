"""Reference implementations that compute each job's expected output row by row, without Spark.

Nothing here imports the library, so a bug in its patterns or rules cannot affect expected results.
"""
