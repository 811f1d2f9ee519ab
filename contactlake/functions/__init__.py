"""Column expressions: text parsing and the per-call reporting rules."""
