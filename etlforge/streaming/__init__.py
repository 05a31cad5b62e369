"""Structured Streaming jobs over landing folders.

Every job keeps its progress in a checkpoint folder and writes idempotently,
so a stopped job restarts where it left off without losing or repeating
rows. ``available_now=True`` processes everything that has landed and stops,
which suits scheduled runs; otherwise the query keeps running.
"""
