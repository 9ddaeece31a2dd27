-- The name @input composed, in lower case and with single spaces.
trim(regexp_replace(lower(nfc_normalize(@input)), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ')
