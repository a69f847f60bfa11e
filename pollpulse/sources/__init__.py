"""Raw-table readers, ingestion with a quarantine, and table publication."""
