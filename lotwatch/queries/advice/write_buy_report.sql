SELECT item_url,
    CASE
        WHEN signal = 'NO_DATA' THEN 'Нет данных за последние сутки для ' || name || '.'
        ELSE 'Аук ' || coalesce({{formatted_price: min_price}}, '—')
            || ', покупали ' || {{formatted_price: percentile_price}} || ' х ' || typical_quantity
            || ' штук. |' || name || '| Покупай ниже ' || {{formatted_price: buy_below}} || '. '
            || if(signal = 'BUY', 'Есть варианты', 'Жди рынка')
    END AS line
FROM {{buy_signals}}
