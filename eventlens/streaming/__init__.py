"""Continuous versions of the jobs on Structured Streaming.

Every job takes a streaming DataFrame (files landing in a folder, or a Kafka
topic via ``eventlens.sources.topics``), a checkpoint folder and output paths,
and returns the started ``StreamingQuery``.  State and source offsets live in the
checkpoint, so a stopped job resumes where it left off; outputs are written
exactly once, either by Spark's file sink or by batch-id-keyed writes in
``foreachBatch``.
"""
