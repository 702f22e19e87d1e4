"""Column-level helpers: time zones, fiscal periods, JSON typing and text."""
