"""Writers for output tables, status files and key-value stores."""
