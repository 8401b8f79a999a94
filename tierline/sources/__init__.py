"""Data sources and sinks: files, landing directories, stored tables, catalogs and databases."""
