SELECT request_id, shop_id, item_id, is_cold, pred_34, pred_12, pred_6, floored AS item_cnt_month FROM trend_forecast
