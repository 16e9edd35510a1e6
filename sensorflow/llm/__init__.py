"""Operators that turn a web-scale document collection into language-model training data."""
