"""Parsing, linking, listing and searching of a documentation site."""
