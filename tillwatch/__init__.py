"""Shopper-fraud features, training tables and monitoring for a grocery delivery service, on Spark."""

__version__ = "0.1.0"
