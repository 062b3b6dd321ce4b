"""Readers for landed tables and uploaded files."""
