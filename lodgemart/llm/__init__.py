"""LLM training data preparation: filtering, deduplication, decontamination, tokenization and sharding."""
