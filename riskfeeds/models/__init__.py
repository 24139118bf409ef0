"""Spark ML models trained on the provider feeds."""
