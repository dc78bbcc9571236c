"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows."""
