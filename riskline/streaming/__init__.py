"""Structured Streaming jobs.

Every job checkpoints its progress and writes each micro-batch to its own
``batch_id=N`` folder with overwrite, so a batch replayed after a stop or a
lost executor replaces its earlier attempt instead of adding to it. Stateful
jobs emit updated rows (update mode); the current result is the latest row per
key across batches, read back with a single aggregation.
"""
