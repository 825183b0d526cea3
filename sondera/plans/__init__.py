"""Batch jobs: sources, transformations and sinks composed into restartable runs."""
