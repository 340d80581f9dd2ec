"""Reports on the input lines, the features and the customer base."""
