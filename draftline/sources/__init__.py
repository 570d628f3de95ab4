"""Readers of landed feeds, and readers and writers of the store."""
