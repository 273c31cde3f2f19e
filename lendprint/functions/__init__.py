"""Builders for scalar Spark SQL expressions.

Every function takes a SQL string, usually a column name, and returns a SQL string, so they compose freely and run as
built-in expressions: ``df.selectExpr(day_period("updated_at"))``. Use ``pyspark.sql.functions.expr`` to get a Column.
Strings are used because a table of 153 features has thousands of expression nodes, and each Column node costs several
calls into the JVM before any data is read.
"""
