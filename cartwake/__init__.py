"""Clickstream ingestion, funnels and shopper analytics for e-commerce, built on Apache Spark."""

__version__ = "0.1.0"
