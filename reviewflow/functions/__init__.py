"""Row-level column expressions for both batch and streaming queries."""
