-- Symbol rows that fit the declared widths: symbol at most 5 characters, name at most 255.
SELECT key, symbol, name FROM symbols
WHERE coalesce(length(symbol) <= 5, true) AND coalesce(length(name) <= 255, true)
