"""Load plans that define how each source's raw rows are cleaned, validated, joined to dimensions and written."""
