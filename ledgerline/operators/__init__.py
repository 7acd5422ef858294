"""Reusable DataFrame operators: gap-free keys, latest-row selection, checks, as-of joins."""
