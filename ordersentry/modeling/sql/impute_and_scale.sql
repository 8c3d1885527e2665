-- uses: featured_numbers, modeling_frame
WITH cells AS (
    SELECT id AS order_id, id IN (SELECT order_id FROM modeling_frame) AS is_training,
           variable, value
    FROM featured_numbers
), medians AS (
    SELECT variable, median(value) FILTER (is_training) AS middle FROM cells GROUP BY variable
), filled AS (
    SELECT *, coalesce(value, middle) AS x FROM cells JOIN medians USING (variable)
), ranges AS (
    SELECT variable, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS spread
    FROM filled WHERE is_training GROUP BY variable
)
FROM (SELECT order_id, is_training, variable, (x - middle) / if(spread = 0, 1, spread) AS scaled
      FROM filled LEFT JOIN ranges USING (variable))
PIVOT (first(scaled) FOR variable IN (
    'customer_zip_code_prefix', 'item_count', 'product_count', 'seller_count', 'total_price',
    'total_freight_value', 'payment_installments_max', 'payment_count', 'total_payment_value',
    'customer_historical_problematic', 'customer_historical_orders',
    'customer_historical_problem_rate', 'purchase_hour', 'order_total_value', 'freight_ratio',
    'avg_item_price', 'estimated_delivery_days', 'approval_delay_hours', 'seller_city_nunique',
    'seller_state_nunique', 'category_count', 'total_product_weight_g', 'avg_product_weight_g',
    'max_product_weight_g', 'total_product_volume_cm3', 'avg_product_volume_cm3',
    'max_product_volume_cm3', 'avg_product_photos_qty', 'avg_product_description_length',
    'seller_historical_problem_count', 'seller_historical_order_count',
    'seller_historical_problem_rate', 'category_historical_problem_count',
    'category_historical_order_count', 'category_historical_problem_rate',
    'seller_total_order_count', 'shipping_limit_days'))
