"""Structured Streaming jobs that update tables incrementally as data arrives.

Quotes may be corrected years later, so no job uses a watermark and late data is never dropped.
Results are independent of arrival order and micro-batch boundaries.
"""
