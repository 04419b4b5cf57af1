SELECT t.region_text, t.normalised, m.market AS lookup_market, t.locations
FROM (SELECT region AS region_text, CASE WHEN region IS NOT NULL THEN array_to_string(list_transform(string_split(lower(trim(region, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS normalised, count(DISTINCT location_id) AS locations
      FROM store_locations GROUP BY region) t
LEFT JOIN (SELECT CASE WHEN region IS NOT NULL THEN array_to_string(list_transform(string_split(lower(trim(region, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS r, market FROM region_markets) m ON t.normalised = m.r
