"""Scalar expression helpers.

Most take and return Spark SQL expression strings, so they can be nested in ``selectExpr``,
``where`` and :func:`jobtide.functions.expressions.aliased_columns`, and run in the JVM.
"""
