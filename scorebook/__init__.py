"""Spark pipelines that turn a provider's JSON football results into validated league tables."""

__version__ = "0.1.0"
