"""Streaming jobs that maintain the same tables as the batch jobs, incrementally.

No stream uses a watermark, so late events are never dropped. Results match the batch job over the same events,
regardless of arrival order, micro-batch boundaries or restarts.
"""
