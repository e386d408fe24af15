"""Tillslip: a Spark lakehouse for shelf prices from multiple vendors' JSON feeds with evolving schemas."""

__version__ = "0.1.0"
