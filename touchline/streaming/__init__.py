"""Structured Streaming jobs: delivered files are picked up from a landing folder as they
arrive and applied through the warehouse loads in ``foreachBatch``.

Exactly-once output: each micro-batch writes its results into folders named by its batch id
(overwriting on a replay) and records the id in a ledger as its last step; state is always
read from the last committed batch before the current one.  With the stream's own checkpoint
for file progress, a stop and restart after any micro-batch neither skips nor repeats a file.
"""
