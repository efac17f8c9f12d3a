"""Structured Streaming jobs that process files as they arrive in a directory.

Revisions can arrive years late and must still be applied, so no watermark could safely expire
state. These jobs therefore keep no state on the executors. State is stored in tables partitioned
by month or week, and each micro-batch reads and writes only the affected partitions.

Every write is either guarded by the batch ID or idempotent, so restarting a job with the same
``output_dir`` neither loses nor duplicates rows. Each job returns its stored result once it has
processed all available input.
"""
