"""Structured Streaming jobs: keeping a catalog current from a stream of
changes or typed entries, and serving searches that arrive as a stream."""
