"""Data sources and sinks: datasets, topics, recordings, the store and scratch storage."""
