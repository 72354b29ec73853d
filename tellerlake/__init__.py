"""Pipelines that turn a retail bank's customer and transaction CSV feeds into reports, using plain Apache Spark."""
