"""Operators that turn crawled text into language-model training data."""
