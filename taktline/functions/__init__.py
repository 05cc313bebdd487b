"""Column expressions: row-level facts, metrics, exact rounding, calendar periods and word matching."""
