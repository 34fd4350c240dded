"""Operators that turn a corpus of documents into training data: deduplicate, filter, count, mix and pack."""
