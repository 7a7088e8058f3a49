"""Change-driven jobs over Structured Streaming feeds."""
