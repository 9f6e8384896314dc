"""Readers for stored tables, text files, landed feeds and external systems."""
