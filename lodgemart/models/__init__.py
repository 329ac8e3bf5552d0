"""Statistical models fitted on the warehouse."""
