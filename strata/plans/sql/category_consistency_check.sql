WITH lk AS (SELECT DISTINCT lower(trim(category, ' ')) AS c, lower(trim(sub_category, ' ')) AS s FROM category_map),
p AS (SELECT DISTINCT product_id, category, sub_category FROM product_catalog)
SELECT product_id, category, sub_category,
       CASE WHEN lower(trim(sub_category, ' ')) IN (SELECT s FROM lk) THEN 'category mismatch' ELSE 'unknown sub_category' END AS problem
FROM p
WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.c = lower(trim(p.category, ' ')) AND lk.s = lower(trim(p.sub_category, ' ')))
