SELECT * FROM base_silver
