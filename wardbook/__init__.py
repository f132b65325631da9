"""Spark jobs that turn crawled property ads into a warehouse, market reports and models."""
