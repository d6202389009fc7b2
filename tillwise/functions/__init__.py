"""Column expressions and join helpers: exact rounding, bands, calendar parts, report text, safe broadcasts."""
