"""Incremental jobs on Structured Streaming.

Sources are file streams over table folders (new Parquet files are new
input). Every job keeps its offsets in a checkpoint under the session's
checkpoint directory and writes through ``foreachBatch`` into one committed
unit per micro-batch (``epoch=<id>``): a micro-batch replayed after a crash
finds its unit already committed and skips it, or writes it again beside a
half-written attempt, so no row is lost or counted twice.
"""
