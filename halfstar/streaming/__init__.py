"""Structured Streaming jobs.

Each call processes all available files and returns the stored result. Calling it again with the same output
folder resumes from the checkpoint. Pass ``every="1 minute"`` to keep it running on a processing-time trigger.
"""
