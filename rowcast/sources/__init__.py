"""File readers and catalog management for tables and views."""
