"""Table schemas, readers, dump directories and the load ledger."""
