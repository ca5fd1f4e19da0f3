"""Preparing text for training language models: filtering, deduplication, decontamination,
masking of personal data, tokenizing, and reading and writing web archives."""
