"""Column expressions and declared schemas shared by the operators."""
