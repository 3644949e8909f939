"""Streaming jobs that keep stored tables up to date, regardless of row order or batch boundaries.

No job sets a watermark, because late data must not be dropped. Each returns its running query.
"""
