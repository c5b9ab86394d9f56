SELECT table_name, offered_rows - violating_rows AS row_count FROM {{star_offers}}
