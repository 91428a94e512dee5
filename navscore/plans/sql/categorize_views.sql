SELECT w.client_id, w.page, w.freq, m.category_id FROM views w JOIN category_map m USING (page)
