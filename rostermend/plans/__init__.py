"""DataFrame transformations that plan changes and compute the resulting tables."""
