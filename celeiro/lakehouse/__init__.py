"""Star schema storage: table definitions, writers, readers and validation."""
