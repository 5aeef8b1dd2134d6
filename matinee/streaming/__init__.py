"""Structured Streaming jobs that incrementally update stored results as ratings and films arrive.

The jobs use no watermark: late data is always processed, and the results do not depend on
micro-batch boundaries or arrival order.
"""
