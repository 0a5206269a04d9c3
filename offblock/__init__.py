"""Explore, model and predict flight arrival delays on Spark, using features available at takeoff."""

__version__ = "0.1.0"
