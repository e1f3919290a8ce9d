"""Report upkeep over raw files that keep arriving."""
