-- The text of the markup @input. Only the entities that browsers write when saving a page are decoded.
replace(replace(replace(replace(
    trim(regexp_replace(regexp_replace(@input, '<[^>]*>', '', 'g'), '\s+', ' ', 'g'), ' '),
    '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')
