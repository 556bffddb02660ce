"""Column expressions that require no shuffles, Python UDFs or session configuration."""
