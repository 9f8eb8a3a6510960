"""Data sources and sinks: feeds, raw files, stored tables and map exports."""
