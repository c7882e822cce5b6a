SELECT delivery_id, line_no, order_id, reason FROM judged_feed WHERE reason IS NOT NULL
