"""Build a validated media catalog from a crawler's stored pages, datasets and logs with Spark."""

__version__ = "0.2.0"
