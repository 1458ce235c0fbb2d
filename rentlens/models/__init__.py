"""Training, scoring, explaining and storing rent and days-on-market models."""
