"""Structured Streaming jobs: sources with declared schemas, de-duplication and exactly-once sinks."""
