"""Structured Streaming jobs: the log and the landed files read as streams, with restartable,
exactly-once sinks."""
