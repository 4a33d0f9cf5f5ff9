"""Table writers: plain tables for full rebuilds and versioned tables for in-place updates."""
