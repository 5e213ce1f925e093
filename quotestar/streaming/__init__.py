"""Structured Streaming jobs: incremental file ingest, live boards and monitors.

Every stream writes through ``foreachBatch`` into Parquet tables with writes
keyed by batch id (a replayed batch overwrites its own output), and keeps its
progress in a checkpoint folder, so a restarted query neither skips nor
repeats input. Results that depend on everything arrived so far are
recomputed for the partitions a batch touched, from the stored input.
"""
