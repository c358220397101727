"""Column expressions shared by the operators: time handling and keyed hashes."""
