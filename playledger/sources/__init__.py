"""I/O for feeds, warehouse folders, the catalog service and databases."""
