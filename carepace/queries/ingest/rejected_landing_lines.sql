SELECT feed, file_name, landed_at, line_text FROM {{landed_fields}} WHERE NOT is_readable
