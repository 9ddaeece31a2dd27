-- Whether the label @input is a real time and nothing else.
coalesce(length({{trimmed_text: @input}}) = 20 AND {{label_time: @input}} IS NOT NULL, false)
