"""Reading inputs, ingesting raw files, writing tables and reaching SQL warehouses."""
