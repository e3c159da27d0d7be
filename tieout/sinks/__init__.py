"""Idempotent writers that are safe to rerun after a failure."""
