"""Data sources and sinks: files, databases, connectors and the shared scratch directory."""
