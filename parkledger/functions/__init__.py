"""Column expressions shared by the operators: cleaning, calendar, keys, names."""
