"""Ingestion of delivered exports: staging, type casting and cleaning."""
