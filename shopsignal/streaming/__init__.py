"""Structured Streaming jobs. Each one resumes from its checkpoint without losing or duplicating rows."""
