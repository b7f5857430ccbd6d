"""Helpers and hand-built tables for the tests."""
