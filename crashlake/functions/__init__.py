"""Column expressions for lenient parsing, timezone-naive timestamps, geospatial calculations and basic statistics."""
