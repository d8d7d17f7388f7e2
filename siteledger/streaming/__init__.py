"""Structured Streaming jobs. No watermarks are used, so late-arriving data is never dropped."""
