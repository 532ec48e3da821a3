"""Column-level helpers: rule predicates, calendar parts, ratios and labels."""
