"""Bronze layer: raw ingestion of landed files, with lineage. Data that fails to load is quarantined, never dropped."""
