"""Data tests for the models, and audits for data quality issues those tests cannot detect."""
