SELECT item_url, oldest_deal, newest_deal FROM {{percentile_prices}}
