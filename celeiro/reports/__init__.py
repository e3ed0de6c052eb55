"""Paginated listings and cross-fact reports. Each report covers all keys in one plan; single-key queries filter it."""
