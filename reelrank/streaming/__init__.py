"""Structured Streaming jobs over incoming files and the live rating feed.

Each job stores its checkpoint and tables under one directory, and resumes from there without
dropping or duplicating ratings. The `run_<job>` entry points replay the stored feed through a job.
"""
