"""Writers for job outputs, per-market directories and incrementally updated tables."""
