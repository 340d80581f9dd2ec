"""DataFrame transformations that build the clipped feature table from invoice lines."""
