"""General-purpose DataFrame operators with no study-specific logic."""
