"""Continuous loads and monitors on Structured Streaming.

None of them uses a watermark: late rows are never dropped, and results don't depend on micro-batch
boundaries, micro-batch order, or restarts.
"""
