"""Structured Streaming versions of the incremental jobs.

Each job reads a table as a stream of Parquet files, keeps its progress and state in a
checkpoint folder, and writes its result so that a replayed micro-batch rewrites the
same files: stopping and restarting from the checkpoint neither loses nor repeats rows.
No watermark is set, because no row may be dropped as late; the state therefore keeps
one entry per key seen (shipment, alert or route).  For large key counts, run the
session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""
