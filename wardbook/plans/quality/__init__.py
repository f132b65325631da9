"""Data quality: profiles the raw data, and quarantines or repairs invalid rows."""
