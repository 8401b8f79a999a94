"""Retail sales pipeline: CSV deliveries through bronze, silver and quarantine to revenue reports."""
