"""Domain-agnostic operators that take DataFrames and return DataFrames or statistics."""
