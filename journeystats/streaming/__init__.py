"""Incremental jobs: keep tables current while new shards or log records arrive.

Both jobs run a Structured Streaming query over a file source with a
checkpoint, so that a stopped job resumes from its saved progress without
losing or repeating input. They can run continuously or, as here, until the
available input is consumed (``availableNow``).
"""
