"""Preparation of language-model training data: formatting, filtering, deduplication, mixing, sharding, encoding."""
