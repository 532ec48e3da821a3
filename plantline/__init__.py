"""plantline: validation, curation and reporting of factory operations data on Spark."""

__version__ = "0.1.0"
