"""Reusable DataFrame transformations that do not reference any specific stored table."""
