"""DataFrame transformations that operate on all sites at once."""
