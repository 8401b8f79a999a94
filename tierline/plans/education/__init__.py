"""School enrollment pipeline: ingest and clean uploads, then build 25 gold tables and two models."""
