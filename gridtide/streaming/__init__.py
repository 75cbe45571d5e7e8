"""Structured Streaming jobs. All resume from a checkpoint without losing or duplicating rows."""
