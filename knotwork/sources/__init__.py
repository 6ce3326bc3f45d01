"""Data sources and sinks: Parquet exports, databases, JSON Lines and versioned snapshots."""
