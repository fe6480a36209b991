"""DataFrame-to-DataFrame analytics, grouped by theme."""
