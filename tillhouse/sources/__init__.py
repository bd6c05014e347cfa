"""Data sources and sinks: catalog tables, topics, CSV files and the shared scratch directory."""
