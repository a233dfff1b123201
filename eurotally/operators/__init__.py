"""Ledger operators: pure DataFrame-in, DataFrame-out functions.

They work the same on batch and (where noted) streaming DataFrames, never
collect data to the driver and use only built-in Spark expressions, except the
few places that say why they need more.
"""
