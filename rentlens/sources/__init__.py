"""Readers for input tables and files, and sinks for versioned tables and reports."""
