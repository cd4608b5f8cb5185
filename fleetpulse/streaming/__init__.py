"""Structured Streaming jobs for the live monitor.

Every job reads its topic with an explicit schema, checkpoints its progress,
and writes through ``foreachBatch`` into folders keyed by the micro-batch id,
so a replayed micro-batch rewrites exactly its own output and a restart
resumes where the checkpoint left off.
"""
