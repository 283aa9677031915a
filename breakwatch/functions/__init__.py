"""Column expressions shared by the operators (time arithmetic, ids, text parsing)."""
