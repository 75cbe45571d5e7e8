"""DataFrame transformations that build reports from readings, messages and stored windows."""
