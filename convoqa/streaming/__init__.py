"""Structured Streaming jobs.

Each job takes a streaming DataFrame, processes all available data, and stops. Progress is
checkpointed in the namespace, so the next run resumes without losing or duplicating rows.
The live transcript pipeline can also run continuously.
"""
