"""Reusable DataFrame transformations that form the core of the library."""
