"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes the available data, stops and returns its table. When rerun with the same ``output_dir``, it resumes
from its checkpoint and reads only new files. If ``spark.foldwise.streaming.pollInterval`` is set (for example to
"1 minute"), it polls for new files until its query is stopped.
"""
