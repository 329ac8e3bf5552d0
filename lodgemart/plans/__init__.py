"""End-to-end jobs that chain staging, validation, loading and reporting."""
