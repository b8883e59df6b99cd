"""Extraction of the main text from web pages."""
