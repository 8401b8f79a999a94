"""Structured Streaming counterparts of the batch jobs.

No stream sets a watermark, because late-arriving sales, orders and rides must still be counted.
Each ``start_*`` function resumes from its checkpoint in the lake. By default it processes all
available data and stops; pass a trigger interval as ``every`` to keep it running.
"""
