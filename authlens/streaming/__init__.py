"""Structured Streaming queries that keep a store up to date.

Each ``start_*`` function returns its running query. With a trigger interval in ``every`` (such as
``"5 seconds"``), the query runs until stopped; with ``every=None``, it processes the available data
and terminates. In both modes, it resumes where it left off when restarted on the same store.
"""
