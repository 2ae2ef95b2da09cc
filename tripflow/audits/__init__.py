"""Audits for data lineage, rejected records, change history and cross-layer reconciliation."""
