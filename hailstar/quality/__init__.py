"""Data quality: declarative checks, and audits of source data and rows rejected by cleaning."""
