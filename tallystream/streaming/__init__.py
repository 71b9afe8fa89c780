"""Structured Streaming jobs over the record stream.

A *micro-batch* ("delivery" in logs and tokens) is the data Spark processes in one trigger. A *batch*
is the one-minute interval in which a record arrived. A micro-batch may contain many batches or part
of one, in any order, and no job's result depends on how the two align. That rules out watermarks,
which drop late data. Instead, each micro-batch is reduced to a partial result that is merged into a
persisted table.
"""
