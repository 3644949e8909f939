"""Incremental refresh of the organisation master from staging."""
