"""Whole jobs over a folder of raw exports, each a function of (spark, folder)."""
