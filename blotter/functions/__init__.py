"""Scalar expression builders based on built-in Spark functions.

Each takes and returns Spark SQL expression strings; a column name is a valid expression.
Pass the result to `selectExpr`, `where` or `pyspark.sql.functions.expr`. Strings can be nested in
higher-order function lambdas and need a single JVM call instead of one per operator.
"""
