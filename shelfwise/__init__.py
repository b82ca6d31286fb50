"""Cleaning, reporting and best-seller models for scraped retail catalogues, on Spark."""

__version__ = "0.1.0"
