"""Data profiling, feature engineering and supervised learning for tabular data on Spark."""

__version__ = "0.1.0"
