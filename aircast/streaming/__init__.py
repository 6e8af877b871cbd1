"""Structured Streaming jobs that keep the daily tables current.

Every job reads landed files with ``readStream`` and applies each
micro-batch in ``foreachBatch`` with order-independent "latest wins" merges
into partitioned Parquet tables; only partitions a batch touches are
rewritten.  Progress lives in the query's checkpoint folder, so a restart
resumes where it stopped, and a replayed batch rewrites the same rows.
"""
