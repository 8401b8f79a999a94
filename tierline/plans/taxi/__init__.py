"""Taxi ride pipeline: suspicious rides, weekly statistics and the top rides to investigate."""
