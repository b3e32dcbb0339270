"""Operators for preparing language-model training data, as Spark jobs.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables under a folder. Text work inside tasks
runs on whole Arrow batches with numpy (``kernels``), partitioned by Spark.
"""
