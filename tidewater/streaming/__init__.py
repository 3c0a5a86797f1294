"""Incremental ingest with Structured Streaming.

Both jobs read newly landed Parquet files with a declared schema and merge
each micro-batch into a keyed table through ``foreachBatch``. The table is
a set of batch partitions: a batch writes, per key, the one row that could
change the key's current state, and readers reduce the partitions per key.
Each batch overwrites only its own ``batch`` partition, so replaying a batch
after a failure rewrites the same rows and nothing is lost or counted twice;
the stream's checkpoint records which files were taken.
"""
