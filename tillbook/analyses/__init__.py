"""Business analytics queries over the sales, feature and store tables."""
