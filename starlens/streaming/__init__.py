"""Analyses kept up to date over a stream of arriving reviews."""
