"""Column expressions shared by the ledger operators.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""
