"""Writers: one-part CSV, sorted tab-separated text, and versioned Parquet snapshots."""
