"""Query plan helpers that keep execution distributed and fault tolerant regardless of group size."""
