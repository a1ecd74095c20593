"""Bronze layer: raw source tables, ingested unchanged."""
