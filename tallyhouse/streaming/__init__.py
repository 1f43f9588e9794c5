"""Structured Streaming jobs that incrementally update warehouse tables.

Ledger corrections can arrive months late, so no job sets a watermark or drops late data. Results
are independent of arrival order, micro-batch size and restarts.
"""
