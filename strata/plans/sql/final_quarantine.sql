SELECT * FROM final_quarantine
