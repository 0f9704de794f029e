"""Readers for files, catalogs, databases and paginated APIs."""
