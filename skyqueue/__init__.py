"""Spark jobs that turn observation requests into nightly target lists for each observatory."""

__version__ = "0.1.0"
