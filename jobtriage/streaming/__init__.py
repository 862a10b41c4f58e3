"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, because rows can arrive weeks late and must still be processed. Results are
independent of arrival order and micro-batch boundaries.
"""
