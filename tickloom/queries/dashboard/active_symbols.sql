SELECT as_of, place, symbol, place = 1 AS is_default, is_fallback FROM {{offered_symbols}}
