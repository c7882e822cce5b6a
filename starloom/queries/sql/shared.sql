WITH
-- The raw tables twice: as they were before 2025-10-01, and as they are now.
states(state, until) AS (
    VALUES ('old', TIMESTAMP '2025-10-01'), ('new', TIMESTAMP 'infinity')
),
state_orders AS (
    SELECT state, v.*, quantity::BIGINT * unit_price_cents AS revenue_cents
    FROM states JOIN order_versions v ON loaded_at < until
    QUALIFY row_number() OVER (
        PARTITION BY state, order_id ORDER BY updated_at DESC, batch_hash DESC) = 1
),
state_customers AS (
    SELECT state, md5(customer_id || '|' || valid_from::VARCHAR) AS customer_key,
           customer_id, region, valid_from,
           coalesce(lead(valid_from) OVER (PARTITION BY state, customer_id ORDER BY valid_from),
                    DATE '9999-12-31') AS valid_to
    FROM states JOIN customer_history ON loaded_at < until
),
state_sales AS (
    SELECT o.*, c.customer_key, c.region, c.valid_from
    FROM state_orders o JOIN state_customers c
      ON o.state = c.state AND o.customer_id = c.customer_id
     AND c.valid_from <= o.order_date AND o.order_date < c.valid_to
),
state_facts AS (
    SELECT state, order_id, order_date AS date_key, customer_key, product_id, store_id,
           quantity, unit_price_cents, revenue_cents, updated_at
    FROM state_sales
),
current_orders AS (SELECT * EXCLUDE (state) FROM state_orders WHERE state = 'new'),
old_orders AS (SELECT * EXCLUDE (state) FROM state_orders WHERE state = 'old'),
customers AS (SELECT * EXCLUDE (state) FROM state_customers WHERE state = 'new'),
old_customers AS (SELECT * EXCLUDE (state) FROM state_customers WHERE state = 'old'),
sales AS (SELECT * EXCLUDE (state) FROM state_sales WHERE state = 'new'),
old_sales AS (SELECT * EXCLUDE (state) FROM state_sales WHERE state = 'old'),
facts AS (SELECT * EXCLUDE (state) FROM state_facts WHERE state = 'new'),
old_facts AS (SELECT * EXCLUDE (state) FROM state_facts WHERE state = 'old'),

-- Every text in the feeds, with what it means as a date, a timestamp and an integer.
texts AS (
    SELECT unnest([order_date, quantity, unit_price_cents, updated_at]) AS text FROM order_feed
    UNION SELECT valid_from FROM region_feed
),
text_parts AS (
    SELECT text, unnest(regexp_extract(text,
        '^(\d{4}-\d\d-\d\d|\d{8})(?:[T ](\d\d:\d\d|(?:\d\d:\d\d:\d\d|\d{6})(?:\.\d+)?)'
        || '(Z|[+-]\d\d|[+-]\d{4}|[+-]\d\d:\d\d)?)?$', ['day', 'clock', 'offset_text']))
    FROM texts
),
text_numbers AS (
    SELECT text, clock, offset_text,
           CASE WHEN day NOT LIKE '0000%'
                THEN try_strptime(replace(day, '-', ''), '%Y%m%d') END AS midnight,
           rpad(replace(replace(clock, ':', ''), '.', ''), 12, '0') AS digits
    FROM text_parts
),
meanings AS (
    SELECT text,
           CASE WHEN digits[1:2] <= '23' AND digits[3:4] <= '59' AND digits[5:6] <= '59'
                THEN midnight + to_hours(digits[1:2]::INT) + to_minutes(digits[3:4]::INT)
                     + to_microseconds(digits[5:12]::BIGINT) END AS instant,
           CASE WHEN clock = '' THEN midnight::DATE END AS as_date,
           CASE WHEN offset_text = '' THEN instant END AS as_timestamp,
           instant IS NOT NULL AND offset_text <> '' AS is_zoned,
           regexp_full_match(text, ' *[+-]?\d+ *') AS is_integer,
           CASE WHEN is_integer THEN try_cast(trim(text) AS INT) END AS as_integer
    FROM text_numbers
),
judged_feed AS (
    SELECT f.* REPLACE (d.as_date AS order_date, q.as_integer AS quantity,
                        p.as_integer AS unit_price_cents, u.as_timestamp AS updated_at),
           CASE WHEN (f.order_id <> '' AND f.order_date <> '' AND f.customer_id <> ''
                      AND f.product_id <> '' AND f.store_id <> '' AND f.quantity <> ''
                      AND f.unit_price_cents <> '' AND f.updated_at <> '') IS NOT TRUE
                     THEN 'missing_field'
                WHEN d.as_date IS NULL THEN 'bad_date'
                WHEN u.is_zoned THEN 'zoned_timestamp'
                WHEN u.as_timestamp IS NULL THEN 'bad_timestamp'
                WHEN NOT (q.is_integer AND p.is_integer) THEN 'bad_integer'
                WHEN (q.as_integer BETWEEN 1 AND 1000000
                      AND p.as_integer BETWEEN 0 AND 1000000000) IS NOT TRUE THEN 'out_of_range'
           END AS reason
    FROM order_feed f
    LEFT JOIN meanings d ON d.text = f.order_date
    LEFT JOIN meanings q ON q.text = f.quantity
    LEFT JOIN meanings p ON p.text = f.unit_price_cents
    LEFT JOIN meanings u ON u.text = f.updated_at
),
valid_feed AS (
    SELECT * EXCLUDE (reason),
           struct_pack(order_date, customer_id, product_id, store_id, quantity, unit_price_cents)
               AS payload
    FROM judged_feed WHERE reason IS NULL
),
stored_rows AS (
    SELECT *, struct_pack(order_date, customer_id, product_id, store_id, quantity, unit_price_cents)
               AS payload
    FROM order_versions
),
judged_changes AS (
    SELECT delivery_id, line_no, customer_id, region,
           CASE WHEN customer_id <> '' AND region <> '' THEN as_date END AS valid_from,
           CASE WHEN (customer_id <> '' AND region <> '') IS NOT TRUE THEN 'empty_attribute'
                WHEN as_date IS NULL THEN 'bad_date' ELSE 'ok' END AS verdict
    FROM region_feed f LEFT JOIN meanings ON text = f.valid_from
),
valid_changes AS (SELECT * FROM judged_changes WHERE verdict = 'ok')
