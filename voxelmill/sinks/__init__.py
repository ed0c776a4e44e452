"""Data sinks: versioned Parquet tables, and text files for downstream modelling and reporting tools."""
