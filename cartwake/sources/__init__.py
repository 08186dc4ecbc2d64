"""Data sources and sinks: topics, input tables and the warehouse."""
