-- uses: labelled, build_item_level
WITH lines AS (
    SELECT *, coalesce(product_length_cm, 0) * coalesce(product_height_cm, 0)
              * coalesce(product_width_cm, 0) AS volume
    FROM build_item_level SEMI JOIN labelled USING (order_id)
)
SELECT order_id,
       coalesce(sum(product_weight_g), 0) AS total_product_weight_g,
       avg(product_weight_g) AS avg_product_weight_g,
       max(product_weight_g) AS max_product_weight_g,
       sum(volume) AS total_product_volume_cm3,
       avg(volume) AS avg_product_volume_cm3,
       max(volume) AS max_product_volume_cm3,
       avg(product_photos_qty) AS avg_product_photos_qty,
       avg(product_description_lenght) AS avg_product_description_length
FROM lines
GROUP BY order_id
