SELECT client_id, category_id, freq_sum FROM freqs
