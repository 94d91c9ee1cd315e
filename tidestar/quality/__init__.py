"""Data quality: checks, reconciliation, profiling and anomaly detection."""
