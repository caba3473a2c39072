"""Preparing text corpora for language-model training: cleaning, linking, mixing and sharding."""
