"""Spark MLlib model training and inference on reports and their labels."""
