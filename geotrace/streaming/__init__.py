"""Structured Streaming versions of the line-splitting, parsing and flow jobs.

Every stream keeps its progress in a checkpoint folder and writes through
exactly-once sinks, so a stopped stream resumes without losing or repeating
input.
"""
