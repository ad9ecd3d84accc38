SELECT request_id, item_cnt_month FROM trend_forecast
