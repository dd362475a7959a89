"""City configuration, footprint storage and user-facing SQL views."""
