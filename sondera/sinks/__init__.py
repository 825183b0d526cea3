"""Writers for tables, workbooks and reports."""
