"""Readers for the crawler log, its compressed archives and the watchlist exports."""
