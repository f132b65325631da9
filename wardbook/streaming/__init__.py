"""Structured Streaming jobs that keep tables up to date as pages, raw rows and sightings arrive.

They share their transformations with the batch jobs. Late data is never dropped, and results don't
depend on arrival order, micro-batch boundaries or restarts.
"""
