SELECT * FROM {{latest_users}}
