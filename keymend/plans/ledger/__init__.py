"""Migration of a project-costing ledger to a new chart of accounts, and reconciliation of the result."""
