SELECT client_id, cookie, date, is_verified, page, category_id, freq FROM views
