"""Readers and writers for input tables, GeoParquet, GeoJSON and incrementally updated tables."""
