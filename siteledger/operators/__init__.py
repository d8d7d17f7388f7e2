"""Domain-independent DataFrame operators: skew-resistant joins, ranking and search."""
