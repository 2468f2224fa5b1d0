"""Spark ML models trained on historical scores and routed email as substitutes for external models."""
