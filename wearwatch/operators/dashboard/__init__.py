"""Dashboard datasets, one module per page."""
