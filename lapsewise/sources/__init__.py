"""Readers for source tables and delivered files, and writers for job outputs."""
