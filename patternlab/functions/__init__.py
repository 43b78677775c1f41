"""Column-level helpers: seeded hashing, dense numbering and report text."""
