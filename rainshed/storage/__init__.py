"""Storage layer: lake layout, table versioning, catalog registration and scratch space."""
