SELECT * EXCLUDE table_name FROM ${monthly_status_shares} WHERE table_name = 'credit_card_balance'
