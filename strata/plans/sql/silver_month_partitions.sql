SELECT *, strftime(order_date, '%Y-%m') AS the_month FROM final_silver
