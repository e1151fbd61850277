"""Turn forum comments and their sentiment ratings into text features, models and reports on Spark."""

__version__ = "0.1.0"
