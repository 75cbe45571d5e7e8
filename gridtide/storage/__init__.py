"""Storage layer: idempotent job outputs and the power store."""
