"""Writers for named CSV, GeoJSON and GeoParquet files, and for incrementally updated tables."""
