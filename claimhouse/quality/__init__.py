"""Data quality: validation between layers and audits of the source feeds."""
