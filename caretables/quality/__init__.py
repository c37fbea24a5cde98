"""Data quality: pass/fail checks and audits of feeds, tables and the run log."""
