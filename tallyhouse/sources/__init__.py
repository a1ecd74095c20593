"""Data sources and sinks: extracts, text exports, databases and stored tables."""
