"""Data sources and sinks: input schemas, stored tables and scratch storage."""
