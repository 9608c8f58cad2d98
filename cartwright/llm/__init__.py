"""Operators that turn a raw text corpus into training data, and vector search over its embeddings."""
