"""Continuous jobs over landing tables, built on Structured Streaming.

Each job reads a table as a file stream, reduces every micro-batch with
``foreachBatch`` and adds the result to plain Parquet, in a folder of the batch's
own.  A batch replayed after a restart replaces its folder; the maintained result
is aggregated over all folders when it is read.
"""
