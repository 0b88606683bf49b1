"""Table operators: inventories, searches, reconciliation, enrichment, ledger, tags, audits, writes."""
