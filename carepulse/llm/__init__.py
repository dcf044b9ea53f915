"""Preparation of text corpora for training language models: filters, deduplication, formatting and tokenisation."""
