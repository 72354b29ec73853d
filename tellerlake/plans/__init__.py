"""Batch reports. Each takes a SparkSession and a directory readable by `layers.books.open_layers`."""
