"""Domain-agnostic DataFrame operators, parameterised by key and ordering columns."""
