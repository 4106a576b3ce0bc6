"""Synchronize an account directory with a school roster using Spark."""

__version__ = "0.1.0"
