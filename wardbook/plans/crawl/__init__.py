"""Ingestion of crawled pages into the raw table, and crawl quality checks."""
