SELECT * FROM {{user_rows}} WHERE user_id IS NOT NULL
