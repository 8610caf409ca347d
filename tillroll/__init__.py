"""Retail analytics on Spark: from a raw invoice export to clean, modelled and audited tables."""

__version__ = "0.1.0"
