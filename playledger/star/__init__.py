"""Build the star schema's fact and dimension tables from staged events and catalog rows."""
