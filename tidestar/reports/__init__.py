"""Star schema analytics: reports and predictions over staged sales."""
