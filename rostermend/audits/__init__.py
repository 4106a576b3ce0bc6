"""Pre-sync validation, and audits of planned changes and of records the sync does not modify."""
