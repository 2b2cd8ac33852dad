"""Structured Streaming jobs.

No job uses a watermark, because late readings must always be included. Each job stores its
checkpoint in its output directory and resumes from it. All sinks are idempotent, so reprocessing
a micro-batch gives the same result.
"""
