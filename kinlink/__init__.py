"""kinlink: entity resolution and wealth analytics on Spark.

Noisy person records arrive from several source systems (payroll feeds and
banking-product feeds).  kinlink ingests them into one current records table,
links records that describe the same person with a Fellegi-Sunter model
(blocking, field comparison, EM training, scoring, connected components) and
builds one golden wealth profile per resolved person.  Dashboards, search,
segmentation, quality reports and exports are plain DataFrame functions on top.

Layout:
  sources/    feed readers, the records table, table writes, exports
  functions/  column-level helpers: standardisers, string similarity
  operators/  DataFrame operators: blocking, comparison, model, clustering,
              profiles, dossiers, search, dashboard, segmentation, quality
  plans/      end-to-end jobs (link_records, full_refresh) and per-query jobs
  streaming/  Structured Streaming ingest and monitoring
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
