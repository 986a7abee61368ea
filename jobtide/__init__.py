"""Spark jobs that compute labour-market indicators from two job-offer feeds."""

__version__ = "0.2.0"
