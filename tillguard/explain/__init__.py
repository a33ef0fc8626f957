"""Explainability for detector predictions."""
