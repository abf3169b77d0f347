SELECT * FROM {{rollups}} WHERE hour_start >= '2024-10-28 02:00:00' AND hour_start < '2024-10-28 14:00:00'
