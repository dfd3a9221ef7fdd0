"""Text and vector preprocessing for LLM training. Nothing else depends on this package."""
