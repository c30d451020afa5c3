"""Operators that prepare text for training language models: screening, deduplication,
decontamination, counting and mixing of document collections."""
