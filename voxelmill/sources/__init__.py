"""Data sources: the study's input tables, and parsers for the text files stored in them."""
