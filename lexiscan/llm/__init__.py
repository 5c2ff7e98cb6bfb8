"""Corpus preparation for language-model training: filtering, de-duplication,
tokenization, packing and sharding of document tables."""
