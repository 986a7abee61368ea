"""DataFrame transformations: feed-specific business rules and reusable operators."""
