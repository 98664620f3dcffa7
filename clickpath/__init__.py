"""clickpath: clickstream and ad-click analytics on Spark DataFrames.

The package answers the questions an e-commerce analytics team asks of its
site logs, written as Spark DataFrame plans so that Catalyst can push filters
into the Parquet scan, combine aggregations map-side and pick join strategies
at run time:

* session analysis for a user segment (session length and depth buckets,
  time-proportional samples, leading categories and their top sessions),
* page-to-page conversion along a page flow,
* the most-clicked products of each sales area,
* ad-click monitoring: an abusive-user blacklist fed back into running
  geographic totals, daily top ads per province and a per-minute trend,
  both as batch reports and as a Structured Streaming job.

Layout: ``sources`` read and parse inputs, ``functions`` hold column
expressions, ``operators`` are DataFrame-to-DataFrame transforms, ``sinks``
write result tables, ``plans`` assemble end-to-end jobs and reports, and
``streaming`` holds the micro-batch ad monitor.
"""
