"""Column expressions: flags, dates, ratios, exponential form, similarity."""
