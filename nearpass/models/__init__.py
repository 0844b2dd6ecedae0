"""Statistical models for imputation and anomaly detection."""
