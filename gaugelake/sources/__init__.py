"""Storage access for the lake's tables, its CSV and JSON files, and the SQL catalog."""
