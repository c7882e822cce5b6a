SELECT order_id, o.updated_at AS old_updated_at, n.updated_at AS new_updated_at,
       o.quantity AS old_quantity, n.quantity AS new_quantity,
       concat_ws(',',
           CASE WHEN o.order_date <> n.order_date THEN 'order_date' END,
           CASE WHEN o.customer_id <> n.customer_id THEN 'customer_id' END,
           CASE WHEN o.product_id <> n.product_id THEN 'product_id' END,
           CASE WHEN o.store_id <> n.store_id THEN 'store_id' END,
           CASE WHEN o.quantity <> n.quantity THEN 'quantity' END,
           CASE WHEN o.unit_price_cents <> n.unit_price_cents THEN 'unit_price_cents' END)
           AS changed_columns,
       n.revenue_cents - o.revenue_cents AS revenue_delta_cents
FROM old_orders o JOIN current_orders n USING (order_id) WHERE n.updated_at > o.updated_at
