SELECT item_url, name, liquidity, liquidity IS NULL AS unmeasured FROM market_items
