-- standalone
SELECT DISTINCT feed_id, client_id, cookie, visit_date, is_verified, page, category_id, freq, received_at FROM view_feed
