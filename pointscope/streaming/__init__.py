"""Incremental forms of the jobs with Structured Streaming.

Every stream keeps its progress in a checkpoint under the session's reliable work folder and
writes its result to a table, so a stopped job resumes where it left off without losing or
repeating rows. ``run_until_caught_up`` processes everything available and stops, which is
how a scheduled job (or a test) drives a stream.
"""
