"""Batch jobs that read input, apply operators and write or print the results."""
