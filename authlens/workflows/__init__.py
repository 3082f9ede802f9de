"""Batch workflows. Each batch commits atomically, so an interrupted run leaves no partial writes."""
