"""Structured Streaming jobs for roster edits, export files and the command log.

No job uses a watermark, so late data is never dropped. Each job stores its tables and checkpoint in
one folder and resumes from there with exactly-once semantics.
"""
