"""Column expressions: text parsing, row measures and calendar fields."""
