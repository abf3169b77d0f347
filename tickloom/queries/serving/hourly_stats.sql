SELECT * FROM {{last_twelve_hours}}
