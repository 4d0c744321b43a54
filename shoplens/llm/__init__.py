"""Operators that prepare text and vector collections for language-model training."""
