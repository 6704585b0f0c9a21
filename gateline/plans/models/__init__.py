"""Risk, clustering and anomaly detection models for prioritising inspections and audits."""
