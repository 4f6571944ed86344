"""Reading raw tables, landed files and pages; writing snapshots and published tables."""
