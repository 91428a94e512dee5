SELECT client_id, notes FROM scores
