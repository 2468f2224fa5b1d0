"""DataFrame-to-DataFrame transformations that do not read tables or modify stored state."""
