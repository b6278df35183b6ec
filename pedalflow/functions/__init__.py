"""Column expressions: rounding, calendar seasons, payload numbers, topic filters, timer fields."""
