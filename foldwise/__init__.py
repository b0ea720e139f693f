"""Supervised learning on tabular data with PySpark: read, split, scale, fit, score, rank, refit and export."""

__version__ = "0.1.0"
