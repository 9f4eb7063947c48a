"""Validation and ingestion of sheet entries, JSON payloads and bulk imports."""
