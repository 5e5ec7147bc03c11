"""Structured Streaming jobs that update tables incrementally as files arrive.

Exports can arrive days late and no data may be dropped, so a watermark could never evict state from executor memory.
The streams therefore keep their state in Parquet tables next to their checkpoint. Each micro-batch reads only the
state that its rows can affect and writes its results under its batch ID, which makes replays after a restart
idempotent.

By default, each job processes the available data and returns, so it can be run by a scheduler. Set a trigger
interval in ``pace`` to keep it running.
"""
