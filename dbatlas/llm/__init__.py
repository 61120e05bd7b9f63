"""Preparation of training text at scale: quality, duplicates, leaks, secrets, tokens."""
