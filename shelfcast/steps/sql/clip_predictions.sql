SELECT request_id, shop_id, item_id, is_cold, pred_34, pred_12, pred_6, clipped_34, clipped_12, clipped_6
FROM trend_forecast
