-- The text @input as a finite number, or null.
if(
    regexp_full_match(@input, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(@input AS DOUBLE)),
    try_cast(@input AS DOUBLE), NULL
)
