"""Review data readers and crash-safe result storage."""
