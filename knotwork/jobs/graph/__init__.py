"""Jobs that load and query the property graph."""
