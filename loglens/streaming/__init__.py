"""Structured Streaming jobs over the message stream.

Every job checkpoints to durable storage and writes to an exactly-once sink
(the file sink, or ``foreachBatch`` with idempotent per-batch folders), so a
stop and restart neither loses nor repeats rows. The transforms are the batch
operators themselves, so a stream's final result equals the batch job's.
"""
