"""Pre-build data quality checks for issues that would silently drop, duplicate or corrupt rows."""
