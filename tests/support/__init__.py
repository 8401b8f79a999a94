"""Shared test helpers and handwritten datasets."""
