"""Generic DataFrame operators that take DataFrames and column names and contain no accident-specific logic."""
