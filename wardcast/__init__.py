"""Readmission analytics on Spark: from raw hospital exports to risk scores and reports."""

__version__ = "0.1.0"
