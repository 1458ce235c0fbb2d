"""User-facing queries: quotes, market comparisons, comparables and address search."""
