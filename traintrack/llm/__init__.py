"""Preparation of language-model training text: filtering, deduplication, mixing and tokenization."""
