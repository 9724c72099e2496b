"""Pipelines that run multiple jobs in sequence."""
