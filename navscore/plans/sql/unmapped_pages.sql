, feed_pages AS (
  SELECT page, count(*) AS n FROM (SELECT DISTINCT feed_id, page FROM view_feed) GROUP BY page
), stored_pages AS (SELECT page, count(*) AS n FROM views GROUP BY page)
SELECT page, CAST(coalesce(f.n, 0) AS BIGINT) AS n_feed_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS n_stored_views
FROM feed_pages f FULL OUTER JOIN stored_pages s USING (page)
WHERE page NOT IN (SELECT page FROM category_map)
