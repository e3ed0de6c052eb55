"""Data contracts, the quarantine table, and validation and cleaning reports."""
