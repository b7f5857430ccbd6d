"""Structured Streaming jobs.

Each job processes all available input in bounded micro-batches and returns its output table.
Rerunning it with the same ``output_dir`` resumes from the checkpoint there, whether the previous
run succeeded or crashed. Late-arriving rows are never dropped.
"""
