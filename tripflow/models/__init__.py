"""Statistical models of the clean trips. Each is fitted on aggregates, so training cost barely grows with data volume."""
