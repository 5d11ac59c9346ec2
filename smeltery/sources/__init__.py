"""Data sources and sinks: feeds, exports, catalog tables and scratch space."""
