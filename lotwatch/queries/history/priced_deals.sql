SELECT *, price / quantity AS unit_price, deal_ts::DATE AS deal_date FROM deals WHERE quantity <> 0
