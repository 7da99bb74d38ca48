"""Column-level helpers: exact rounding, t tails, safe correlation, calendars."""
