"""Streaming jobs. None uses a watermark: results are independent of arrival order, and late data is never dropped."""
