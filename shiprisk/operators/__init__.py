"""DataFrame transformations that depend on the input schema but not on where the data is stored."""
