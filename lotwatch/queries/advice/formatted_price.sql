-- The price @input with two decimals, spaces between thousands and the currency sign.
replace(format('{:,.2f} ₽', round((@input)::DECIMAL(38, 6), 2)::DOUBLE), ',', ' ')
