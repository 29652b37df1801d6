"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame and an output directory, and returns the running
stream. The checkpoint is stored in that directory, so restarting with the same directory resumes
the stream with exactly-once semantics. No job uses a watermark, because files can arrive weeks late
and must not be dropped.

Each `stream_*` query takes `(spark, data_dir)`, replays an input table through the job in several
micro-batches and returns the job's final stored output.
"""
