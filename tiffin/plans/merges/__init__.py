"""Two-step loads that report how each write strategy affects a stored table."""
