"""Structured Streaming jobs: ingest of newly landed feed files and the tables kept up to
date from it."""
