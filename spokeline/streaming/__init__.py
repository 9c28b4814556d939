"""Structured Streaming jobs that update tables incrementally.

Rows can arrive months late and none may be dropped, so a watermark could never evict Spark's internal state.
Each stream therefore keeps its state in its tables and writes every micro-batch idempotently.
Results do not depend on arrival order, batch boundaries or restarts.
"""
