"""Data sources and sinks: the warehouse, CSV extracts and result tables."""
