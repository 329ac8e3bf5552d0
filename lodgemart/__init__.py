"""A short-term-rental data warehouse and its market analytics, built on Spark."""

__version__ = "0.1.0"
