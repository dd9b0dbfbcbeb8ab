"""Column expressions for raw text parsing, business measures and calendar logic."""
