"""Data, split and model checks, reported as tables of findings."""
