-- The tradable quote that stands after each instant at which a symbol was quoted.
SELECT * FROM {{tradable_quotes}} QUALIFY row_number() OVER (PARTITION BY symbol, quote_time ORDER BY seq DESC) = 1
