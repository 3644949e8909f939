"""Staged customer data (attributes, names, cases and codes) and staging maintenance jobs."""
