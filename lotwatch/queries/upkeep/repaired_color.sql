-- The stored color @input without leftover style syntax.
if(@input ILIKE 'color:%', replace(replace(trim(@input, ' '), 'color: ', ''), ';', ''), @input)
