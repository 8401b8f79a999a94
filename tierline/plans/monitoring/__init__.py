"""Monitoring: reports on the run log that all jobs write to."""
