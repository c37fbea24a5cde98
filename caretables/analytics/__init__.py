"""Analytical queries over the silver and gold tables, implemented as DataFrame transformations."""
