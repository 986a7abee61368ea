"""Batch jobs that read files, apply the operators and publish tables."""
