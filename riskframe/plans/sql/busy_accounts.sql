SELECT account_id, count(*) AS deposits, sum(deposit_amount) AS total_amount
FROM month_deposits
GROUP BY account_id
HAVING count(*) >= 3
