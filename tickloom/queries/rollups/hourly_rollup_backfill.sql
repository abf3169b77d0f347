SELECT * FROM {{logged_hours}} WHERE hour_start < '2024-10-28 14:00:00'
