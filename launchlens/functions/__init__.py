"""Reusable builders for scalar Spark SQL expressions.

Each function takes column names or SQL strings and returns a SQL string for `selectExpr`, `where`
or `expr`. All expressions run in the JVM and are independent of the session time zone and ANSI
mode. Caller-supplied values are interpolated only through `sqltext.literal`.
"""
