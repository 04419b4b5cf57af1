SELECT * FROM base_quarantine
