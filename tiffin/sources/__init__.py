"""Landing zone tables and connectors for databases, document exports and paginated APIs."""
