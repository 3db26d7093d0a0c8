SELECT b.account_id, a.product_code, a.segment, b.deposits, b.total_amount,
       :prev_month_start AS month_start, :prev_month_end AS month_end
FROM busy_accounts b JOIN accounts a ON a.account_id = b.account_id
