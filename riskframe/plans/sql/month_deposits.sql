SELECT txn_id, account_id, post_date, deposit_amount, channel
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) AS delivery_rank
      FROM deposit_txns)
WHERE delivery_rank = 1 AND post_date BETWEEN :prev_month_start AND :prev_month_end
