"""Whole jobs over the event tables, each a function of (spark, data_dir)."""
