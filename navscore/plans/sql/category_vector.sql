SELECT client_id, list_slice(notes, 2, 101) AS slots FROM scores
