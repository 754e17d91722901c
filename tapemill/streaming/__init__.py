"""Structured Streaming jobs. Each takes a source, sinks and settings, and returns running queries."""
