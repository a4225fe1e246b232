"""Jobs that write to the warehouse: the scheduled refresh, and repair jobs for cases it doesn't handle."""
