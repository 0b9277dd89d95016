"""Helpers for line parsing, deterministic random numbers, estimator formulas, timestamps and edge arrays."""
