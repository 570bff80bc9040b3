"""Preparation of text corpora for language-model training: scoring, de-duplication, tokens, packing, search."""
