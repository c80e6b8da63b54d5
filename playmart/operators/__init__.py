"""DataFrame transformations: the star schema, data quality checks and skew-handling utilities."""
