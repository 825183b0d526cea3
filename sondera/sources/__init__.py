"""Readers for tables, folders of files, CSV drops and workbooks."""
