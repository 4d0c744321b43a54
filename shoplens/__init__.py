"""shoplens: e-commerce analytics on Spark.

Batch and streaming jobs over a shop's behaviour events, catalog, reviews,
orders and payments.  Every operator is a function from DataFrames to
DataFrames; jobs in ``shoplens.plans`` read tables from a folder, apply the
operators and, where a job stores results, write them as Parquet or text.
"""

__version__ = "0.1.0"
