"""Structured Streaming jobs that keep stored tables up to date.

Each ``start_*`` function takes a source, a target, a checkpoint directory (``progress``) and a trigger ``interval``,
and returns the running query. No job uses a watermark: late data is always processed, and results do not depend on
micro-batch boundaries or restarts.
"""
