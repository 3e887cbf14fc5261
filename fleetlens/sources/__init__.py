"""Readers, ingestion and history stores for collected telemetry."""
