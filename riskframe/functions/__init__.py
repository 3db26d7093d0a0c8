"""riskframe functions."""
