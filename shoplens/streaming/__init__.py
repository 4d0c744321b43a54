"""Structured Streaming jobs: event store, score tables, leaderboards and sink fan-out.

Every job is a ``foreachBatch`` over a stream of raw behaviour events and
reuses the batch operators.  A micro-batch writes its output once per
attempt and commits it with a marker; readers take one committed attempt
per batch, so a batch replayed after a failure is never counted twice and
no output is ever deleted.  The checkpoint records which batches are done.  There is no watermark: an event arriving however late is still
processed.
"""
