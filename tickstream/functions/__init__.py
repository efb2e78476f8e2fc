"""Column expressions shared by the operators: number parsing, epoch arithmetic, cells."""
