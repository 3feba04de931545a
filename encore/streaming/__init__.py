"""Structured Streaming jobs that keep catalogue and post tables current.

Every job reads a file stream of delivered rows, keeps its progress and
operator state in a checkpoint folder, and writes each micro-batch's effect
under a folder named by the batch id, so a batch re-run after a failure or a
restart overwrites exactly what it wrote before: results neither lose nor
repeat input, whatever the batch boundaries.
"""
