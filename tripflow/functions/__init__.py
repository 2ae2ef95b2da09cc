"""Scalar and aggregate expressions.

Each function takes column names or Spark SQL expression strings and returns an expression string, so they
can be composed and used in definitions evaluated before a SparkSession exists. Use them in
``selectExpr`` and ``where``, or convert them to columns with ``named_columns``. All of them run in the JVM.
"""
