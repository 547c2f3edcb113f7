"""Column expressions for time-zone-independent timestamp arithmetic, CSV parsing and column name handling."""
