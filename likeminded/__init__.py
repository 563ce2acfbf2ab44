"""Collaborative filtering on Spark: user similarity, recommendations and confidence estimates."""

__version__ = "0.1.0"
