"""Celeiro: a Spark lakehouse for Brazilian agricultural open data."""

__version__ = "0.1.0"
