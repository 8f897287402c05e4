"""Column expressions: calendar periods, payout rules, load marks, text values."""
