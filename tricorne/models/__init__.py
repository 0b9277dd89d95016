"""Spark ML models built on triangle features."""
