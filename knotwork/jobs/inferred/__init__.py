"""Jobs that generate, store and query inferred edges."""
