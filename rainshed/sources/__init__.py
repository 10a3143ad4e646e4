"""Readers for input tables, folders of small files, code lists and the forecast service."""
