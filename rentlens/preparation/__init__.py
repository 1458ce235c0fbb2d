"""Cleaning, deduplication and splitting of raw vendor exports into listing tables."""
