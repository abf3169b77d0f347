SELECT * EXCLUDE (time_was_cut) FROM {{csv_trades}} WHERE NOT time_was_cut
