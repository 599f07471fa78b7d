"""End-to-end reconciliation plans: the rule-driven engine and the bundled jobs."""
