"""Streaming jobs that process a table's files as they arrive and incrementally update a store."""
