"""Preparation of text corpora for language-model training: archives, filters, de-duplication, mixing and token files."""
