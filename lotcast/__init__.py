"""Spark jobs for half-hourly demand forecasting at hospital car parks."""

__version__ = "0.1.0"
