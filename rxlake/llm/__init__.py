"""Preparing text corpora for language-model training: deduplication, mixing, tokens, archives."""
