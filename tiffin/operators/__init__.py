"""General-purpose DataFrame operators, independent of the warehouse and its tables."""
