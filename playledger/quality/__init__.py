"""Data quality checks that report loaded, dropped, duplicated and rejected records."""
