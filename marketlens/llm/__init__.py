"""Preparing text corpora for language-model training: filtering, deduplicating,
tokenizing, packing, archiving and sharding documents and web pages."""
