SELECT row_key, family, qualifier, value, version FROM newest
