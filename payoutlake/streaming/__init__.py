"""Structured Streaming jobs that update tables incrementally.

Late data is never dropped, so results don't depend on micro-batch boundaries or arrival order. Each job returns a
`TableStream`, which can process the available data and stop, or run on a processing-time trigger.
"""
