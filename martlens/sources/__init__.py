"""Reading the marketplace warehouse: declared schemas, table loading, catalog listings."""
