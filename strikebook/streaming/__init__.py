"""Structured Streaming jobs that update output tables with exactly-once semantics, regardless of arrival order.

Each module has a `start` function that takes streaming DataFrames and an output directory, and a `table`
function that opens the output table. Restarting with the same directory resumes where the last run stopped.
"""
