"""Storage layer: TSV exports, versioned Parquet tables and the shared scratch directory."""
