"""Point of sale (POS): clean transactions and export a JSON sales summary."""
