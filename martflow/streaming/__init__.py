"""Structured Streaming forms of the warehouse jobs.

Every job reads its topic as a stream, drops replays by the
positions it has seen, and does its work in ``foreachBatch``.  Outputs
and carried state are written per micro-batch id, so a batch that is run
again after a failure rewrites exactly what it wrote before; restarts
resume from the stream checkpoint.
"""
