"""Preparation of text corpora for training language models: filtering, de-duplication, encoding and packing."""
