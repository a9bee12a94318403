"""Job entry points. Each takes a SparkSession and the input table directory, and returns a result.

Load jobs also accept ``output_dir``. If it is omitted, they write to scratch space under
``spark.checkpoint.dir``, which is deleted when the application ends.
"""
