"""DataFrame -> DataFrame operators. Each takes raw or prepared tables and returns a table."""
