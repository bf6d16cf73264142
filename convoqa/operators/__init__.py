"""DataFrame-to-DataFrame transformations. None of them write to tables."""
