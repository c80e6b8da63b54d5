"""Table storage: full rebuild runs, and tables that support appends or partial overwrites."""
