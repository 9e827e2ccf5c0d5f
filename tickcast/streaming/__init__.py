"""Structured Streaming jobs. Each ``start_*`` function resumes from its checkpoint and returns the running query.

``interval`` is the micro-batch trigger interval. With ``None``, a query processes all available data and then stops.
"""
