-- The text @input without Unicode white space at its ends.
regexp_replace(@input, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
