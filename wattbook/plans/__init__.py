"""Pipeline jobs. Each reads and writes a `Store`, logs to its run ledger, and is safe to retry after any failure."""
