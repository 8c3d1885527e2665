-- The names of the 60 model features, with their places in the featured table.
-- uses: modeling_frame
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (SELECT json_keys(to_json(sizes)) AS names
      FROM (SELECT count(COLUMNS(* EXCLUDE (order_id, problematic_order)))
            FROM modeling_frame) sizes)
