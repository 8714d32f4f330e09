SELECT value, cc_num, is_fraud
FROM card_payments
WHERE flag = 1
