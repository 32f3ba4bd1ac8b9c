"""Structured Streaming jobs over an integer stream.

Rows carry the logical micro-batch they arrived in (``batch_id``); batches
arrive in ascending order, and one Spark micro-batch (an *epoch*) may hold
several logical batches or part of one. Running results are kept as small
state tables in the checkpoint folder, versioned by epoch, so a retried epoch
recomputes from the previous version and a restart resumes where the Spark
checkpoint left off without counting any batch twice.
"""
