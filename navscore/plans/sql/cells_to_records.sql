SELECT row_key, isfictif, isvalid, visites FROM records
