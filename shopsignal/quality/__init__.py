"""Data quality audits and repair jobs for the event table."""
