"""Column expressions shared by operators: strict time parsing, time keys, labels, id lists, rounding."""
