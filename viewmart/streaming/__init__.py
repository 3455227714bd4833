"""Structured Streaming jobs that incrementally update tables as logs arrive.

Each job takes streaming DataFrames and a folder, where it stores its table and checkpoint. Restarting with the same
folder resumes the job with exactly-once semantics.
"""
