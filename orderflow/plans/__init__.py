"""Order, catalog, fact, load and report transformations."""
