"""Readers for source tables and raw lab files, and writers for published and stored tables."""
