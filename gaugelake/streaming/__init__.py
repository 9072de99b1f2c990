"""Structured Streaming jobs. None uses a watermark, so late data is never dropped.

Every job takes a streaming DataFrame as input and returns the started query. By default it processes
all available data and stops; with a trigger interval in ``every``, such as ``"1 minute"``, it keeps running.
"""
