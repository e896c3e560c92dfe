"""Marketplace analytics on Spark: ingestion, cleaning, star schema modelling, data quality checks and reporting."""

__version__ = "0.1.0"
