"""Column expressions that neither shuffle nor depend on the session time zone."""
