"""Operators that prepare training corpora: filter, deduplicate, redact, mix, tokenize, shard."""
