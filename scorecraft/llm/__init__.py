"""Operators that prepare training text at scale: deduplication, scoring, filtering, mixing and tokenizing."""
