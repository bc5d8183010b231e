"""Shelfmark: load, validate and analyse a shop's product catalog and reviews on Spark."""

__version__ = "0.1.0"
