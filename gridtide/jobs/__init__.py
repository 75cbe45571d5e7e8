"""Batch jobs that write tables or documents. Each can be rerun after a failure."""
