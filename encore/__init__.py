"""encore: catalogue and post analytics on Spark DataFrames.

Modules
-------
functions   column expressions shared by every job (tokenizers, number parsing, scores)
sources     readers for the catalogue tables, delivered text lines and text sinks
operators   DataFrame -> DataFrame operators (catalogue, profile, similarity, quality, upsert)
plans       runnable queries over a folder of tables, one function per query
streaming   Structured Streaming jobs that keep tables current as lines arrive
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
