SELECT t.ship_mode_text, c.ship_mode_id, t.lines
FROM (SELECT ship_mode AS ship_mode_text, count(*) AS lines FROM all_lines GROUP BY ship_mode) t
LEFT JOIN ship_mode_codes c ON lower(trim(t.ship_mode_text, ' ')) = lower(trim(c.ship_mode, ' '))
