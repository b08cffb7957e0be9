"""DataFrame -> DataFrame transformations and aggregations."""
