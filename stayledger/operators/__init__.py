"""Reusable DataFrame transformations for building the tables and reports."""
