"""Structured Streaming versions of the ingest and labelling jobs.

Deliveries land as files; each stream reads every new file once, keeps its
progress in a checkpoint folder and applies each micro-batch with
``foreachBatch`` to the same stored tables the batch jobs use. Every batch
write is idempotent (insert-only anti-joins, upserts by key, counts stamped
with the batch id), so a batch replayed after a restart neither loses nor
repeats rows.
"""
