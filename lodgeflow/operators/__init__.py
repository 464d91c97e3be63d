"""General operators: they take column names and know nothing about listings."""
