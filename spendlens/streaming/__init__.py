"""Structured Streaming jobs over the topic log.

``reports`` builds streaming DataFrames (the same operators as batch, on an
unbounded input); ``jobs`` wires them to sources, sinks and checkpoints.
"""
