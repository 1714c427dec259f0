"""Preparing text corpora for training language models: filtering, de-duplication, search and packing."""
