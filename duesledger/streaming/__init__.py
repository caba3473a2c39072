"""Structured Streaming jobs over membership lines as they are exported.

Lines arrive as files; the jobs keep their state in a checkpoint folder, so
a restart continues where the last committed batch ended, without losing or
counting a line twice.
"""
