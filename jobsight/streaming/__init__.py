"""Structured Streaming jobs: first sightings, skill counts, crawl health and
incremental ingest of load batches."""
