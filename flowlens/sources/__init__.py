"""Readers and ingest jobs for the raw inputs."""
