"""Hailstar: a taxi trip lakehouse on Apache Spark, from monthly files to business reports."""

__version__ = "0.1.0"
