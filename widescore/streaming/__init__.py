"""Streaming jobs that update tables incrementally as new samples and labelled records arrive.

Each ``start_*`` function returns a running query. With ``every=None`` it processes all available data
and stops; with a trigger interval such as ``"1 minute"`` it runs until stopped. When restarted with the
same output path, it resumes where it left off.
"""
