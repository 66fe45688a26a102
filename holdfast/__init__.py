"""Audit, model and monitor customer churn on Apache Spark."""

__version__ = "0.1.0"
