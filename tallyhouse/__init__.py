"""Profit-and-loss analytics on Spark, from nested accounting exports to reports."""

__version__ = "0.1.0"
