SELECT s.row_id, s.region, s.market, m.market AS region_market
FROM final_silver s LEFT JOIN (SELECT CASE WHEN region IS NOT NULL THEN array_to_string(list_transform(string_split(lower(trim(region, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS r, market FROM region_markets) m ON s.region = m.r
