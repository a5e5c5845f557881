"""Fraud classification of rail tickets on Spark: preparation, training, scoring and evaluation."""

__version__ = "0.1.0"
