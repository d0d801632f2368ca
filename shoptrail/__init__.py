"""E-commerce event analytics on Spark: raw logs to a star schema, reports, audits and models."""

__version__ = "0.1.0"
