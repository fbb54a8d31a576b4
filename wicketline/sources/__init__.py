"""Schemas, source readers, archive readers and shared storage."""
