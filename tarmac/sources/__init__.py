"""Readers: landed tables, CSV files, archives, the landing manifest and JDBC."""
