"""Reading input tables and writing output tables."""
