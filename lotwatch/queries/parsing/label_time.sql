-- The first time in the label @input, or null if it has none or an impossible one.
try_strptime(
    replace(regexp_extract(@input, '\d\d\.\d\d\.\d{4}, \d\d:\d\d:\d\d'), '.0000,', ''), '%d.%m.%Y, %H:%M:%S'
) AT TIME ZONE 'UTC'
