"""DataFrame transformations for match and player records."""
