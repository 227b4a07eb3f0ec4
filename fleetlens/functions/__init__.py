"""Column expressions: dates, version keys, posture labels, cost rules, keys."""
