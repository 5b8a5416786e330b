"""Scalar functions that build Spark SQL expression strings.

Each takes SQL expressions (usually column names) and returns one, for use in ``selectExpr``, ``where``,
``functions.expr`` or ``spark.sql``. The expressions run in the JVM, return null instead of raising on invalid input
regardless of ANSI mode, and are independent of the session time zone and locale.
"""
