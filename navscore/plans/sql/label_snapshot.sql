-- standalone
SELECT client_id, advertiser, converted, labelled_at FROM (SELECT DISTINCT * FROM conversion_labels WHERE converted IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY client_id, advertiser ORDER BY labelled_at DESC, converted DESC) = 1
