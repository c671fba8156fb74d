"""Operators that prepare text, pages, vectors and conversations as training data."""
