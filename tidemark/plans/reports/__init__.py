"""Batch report generation for all mappings: parameters, sections, export and PDFs."""
