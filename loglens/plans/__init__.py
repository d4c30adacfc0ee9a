"""Queries over the typed log and the watchlist, as functions of DataFrames."""
