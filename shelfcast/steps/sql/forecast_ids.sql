SELECT request_id AS ID, item_cnt_month FROM trend_forecast
