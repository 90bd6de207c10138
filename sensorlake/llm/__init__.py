"""Preparing text for language-model training: filtering, deduplication, mixing, formatting, encoding."""
