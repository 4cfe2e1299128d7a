"""Structured Streaming jobs. None uses a watermark, so events are never dropped for arriving late."""
