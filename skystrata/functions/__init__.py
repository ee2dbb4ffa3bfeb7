"""Builders for Spark SQL expression strings.

SQL strings can be passed directly to ``where`` and ``selectExpr``, and reach the JVM in a single call. Building the
same 32-field projections with ``Column`` operators takes thousands of calls, repeated for every micro-batch.
"""
