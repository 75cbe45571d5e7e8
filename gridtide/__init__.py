"""Sliding-window analytics for city power meters, built on PySpark."""

__version__ = "0.1.0"
