SELECT sk_id_curr, count(*) AS credit_card_count FROM credit_card_balance GROUP BY sk_id_curr
