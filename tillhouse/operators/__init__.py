"""Domain-agnostic DataFrame operators, parameterised by columns, keys and rules."""
