"""Structured Streaming jobs that ingest raw files into bronze and incrementally update downstream tables.

Each job processes the available data, stops, and resumes from its checkpoint on the next run. Jobs that read
bronze take a directory for their tables and checkpoint, and return the updated table contents. None uses an
event-time watermark: trips arrive months late and some are dated years ahead, so any watermark would drop rows.
"""
