"""Serving layer: store reads, the four API routes, and dashboard views."""
