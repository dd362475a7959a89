"""Column functions. Geometries are stored as WKB in binary columns, and cells are 64-bit H3 indexes."""
