"""Sources: landed tables, raw delivery lines, return archives and fixed-width files."""
