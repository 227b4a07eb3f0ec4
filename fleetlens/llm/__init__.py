"""Operators that prepare text, chat and embedding collections for model training."""
