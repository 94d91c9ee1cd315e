"""Incremental warehouse loading and star-schema modelling on Apache Spark."""

__version__ = "0.1.0"
