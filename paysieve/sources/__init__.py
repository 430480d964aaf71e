"""Data sources and sinks: input tables, topics, keyed tables and the shared working directory."""
