"""Streaming jobs. Each takes its input streams and a `Sink`, and returns the started query.

No job uses a watermark: events are processed however late they arrive, and the stored result does not depend on
micro-batch boundaries or restarts.
"""
