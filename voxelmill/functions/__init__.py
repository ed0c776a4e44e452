"""Low-level utilities: SQL expression builders, array helpers and numpy interop."""
