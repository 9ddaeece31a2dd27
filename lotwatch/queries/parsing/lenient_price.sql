-- The digits and decimal mark of the text @input as a number, or null.
nullif(try_cast(regexp_replace(replace(@input, ',', '.'), '[^0-9.]', '', 'g') AS DOUBLE), 'inf'::DOUBLE)
