"""Structured Streaming jobs that keep results current as feed files arrive.

Each job reads a feed as a file stream and handles every micro-batch with
``foreachBatch``: batch outputs go to (day, batch) or (bucket) partitions that a
replayed batch overwrites, and results that depend on whole days are
recomputed for the days a batch touches from the stored rows, so late rows
count exactly and a restart from the checkpoint repeats nothing.
"""
