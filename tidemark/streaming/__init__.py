"""Structured Streaming jobs."""

from tidemark.streaming.current import fold_changes, merge_micro_batch, stream_current

__all__ = ["fold_changes", "merge_micro_batch", "stream_current"]
