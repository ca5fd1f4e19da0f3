"""Incremental processing with Structured Streaming.

Raw rows arrive as files in a landing folder. Each job is a streaming query with a
checkpoint, so a stopped job resumes where it left off. Sinks write each micro-batch into
its own ``epoch=<id>`` folder with overwrite: a batch replayed after a failure replaces
its own output instead of adding to it.
"""
