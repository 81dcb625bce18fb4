"""Operators that clean, score and tokenize large text corpora for language models."""
