SELECT page, category_id FROM category_map
