"""DataFrame operators of the warehouse: keys, marks, checks, staging, star schema, ledger."""
