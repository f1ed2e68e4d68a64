"""Structured Streaming jobs that update tables incrementally as raw files arrive.

Each job takes a `Live` context and returns an unstarted `DataStreamWriter`, so the caller can choose the trigger.
"""
