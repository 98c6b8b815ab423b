"""Operators that prepare training text for language models: filtering, deduplication, scoring, formatting, encoding."""
