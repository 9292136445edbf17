"""Preparing text for language-model training: tokens, languages, duplicates, quality, mixing and packing."""
