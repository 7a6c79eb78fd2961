"""Ingestion, reporting and modelling for air-quality monitoring networks on Apache Spark."""

__version__ = "0.1.0"
