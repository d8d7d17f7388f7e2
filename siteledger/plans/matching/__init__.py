"""Matching locations to stored geocodes by address."""
