"""Streaming jobs that update tables incrementally, using the same operators as the batch jobs.

No job sets a watermark: rows are assigned by event time alone and must be counted even if they
arrive weeks late. Per-stay state is stored in bucketed tables, and each micro-batch reads and
writes only the portion for the stays it contains.
"""
