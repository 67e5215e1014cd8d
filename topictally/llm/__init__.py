"""Preparing text corpora for language-model training: cleaning, deduplicating, counting, packing, searching."""
