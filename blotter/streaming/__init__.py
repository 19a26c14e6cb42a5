"""Structured Streaming jobs that update tables incrementally as files land in an inbox folder.

Each run processes the data that arrived since the previous run, then returns. No job uses a
watermark: victims are reported months late and court records years late, and none may be dropped.
"""
