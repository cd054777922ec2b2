"""Column expressions shared by the operators: column references, predicates, timestamps and value parsing."""
