"""Prepare a corpus for training language models: filter, deduplicate, tokenize, pack, and audit its archives."""
