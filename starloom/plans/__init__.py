"""DataFrame transformations for the sales model. Nothing in this package publishes data."""
