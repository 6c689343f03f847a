"""Structured Streaming versions of the ingest jobs.

Landing files are read as a file stream with a declared schema; progress
lives in a durable checkpoint folder, so a stopped job restarts where it
stopped.  Sinks are exactly-once: appends use Spark's file sink (committed
through its metadata log), and stateful results are written per micro-batch
into a folder named after the batch id, which a replayed batch overwrites
with the same content.
"""
