"""navscore: browsing-audience scoring on Spark.

Stored client histories (a wide-column cell table holding packed visit and
page-view text) and a raw page-view feed are turned into per-client audience
scores: a recency "heat" followed by a dense vector of per-category view
frequencies.  Every operator is a DataFrame transformation built from Spark's
own expressions, so Catalyst plans it and the work scales with the cluster.

Sub-packages:
  functions  column-level helpers: strict parsing guards, packed-text codecs,
             number rendering
  sources    readers and writers: the cell store, text lines, the category map,
             score lines, the page-view feed
  operators  DataFrame-to-DataFrame operators: decoding, views, scoring,
             analytics, approximate summaries, models
  plans      whole jobs that read tables from a folder and write results
  streaming  Structured Streaming versions of the ingest and upsert jobs
"""

__version__ = "0.1.0"
