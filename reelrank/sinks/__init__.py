"""Writers for delimited exports, named files and incrementally updated tables."""
