"""Structured Streaming jobs over file sources. All resume from checkpoints and process each row exactly once."""
