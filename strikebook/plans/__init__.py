"""Resumable pipelines that span multiple jobs or days."""
