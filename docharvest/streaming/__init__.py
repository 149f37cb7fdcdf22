"""Structured Streaming jobs over arriving page captures and mail exports."""
