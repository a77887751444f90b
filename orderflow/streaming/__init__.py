"""Structured Streaming jobs over arriving listings and payment transactions.

Sources are folders of landed Parquet files (one or more per fetch); every
job keeps its progress in a checkpoint folder and can be stopped and
restarted at any point.  Sinks are written per micro-batch through
``foreachBatch`` in a way that makes replaying a batch harmless.
"""
