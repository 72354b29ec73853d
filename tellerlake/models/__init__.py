"""Scoring, segmentation and forecasting models, trained and applied on Spark."""
