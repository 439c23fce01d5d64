"""Query plans: derived tables, reports, extracts, suites and thread analytics."""
