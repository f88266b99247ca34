"""Structured Streaming jobs.

Each job reads a table as a stream of arriving files and adds what every
micro-batch changes to its output with ``foreachBatch``.  Output is kept by
batch id, so a batch replayed after a failure counts once.  Calling a job again
with the same ``out_dir`` resumes from its checkpoint and processes only new
files.
"""
