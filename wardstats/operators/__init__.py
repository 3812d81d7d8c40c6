"""DataFrame-to-DataFrame building blocks: cleaning, validation, merges, analytics."""
