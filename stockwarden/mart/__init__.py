"""The star schema and its two reconciliations, built from valid cleaned rows with audit columns removed."""
