SELECT * FROM final_silver
