"""Preparing text corpora for language-model training: filtering, de-duplication, formatting, sharding."""
