"""Reusable DataFrame transformations, parameterized by keys and measures, with no GMV-specific logic."""
