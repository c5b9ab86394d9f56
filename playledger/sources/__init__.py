"""Data sources: JSON folders, packed deliveries and folders of tables."""
