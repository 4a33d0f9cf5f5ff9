"""Structured Streaming jobs that update tables incrementally as new data lands.

No job uses a watermark, so late data is never dropped. Each job stores its checkpoint in the same layer
as its tables and can be stopped and restarted without losing or duplicating rows.
"""
