"""Spark ML estimators, tuning, probes and persistence."""
