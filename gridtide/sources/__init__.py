"""Readers and decoders that turn each kind of input into typed, validated rows."""
