"""Readers for the trip feed layouts and the model-evaluation study tables."""
