"""Donor screening analytics on Spark.

Cleans raw bilingual screening forms, derives features, builds the report tables
behind a donor dashboard (overview, geography, health, trends, campaigns,
retention), segments donors with k-means and scores eligibility with MLlib
classifiers combined with fixed medical deferral rules.

Layout:
    functions/  column expressions (answer mapping, date parsing, text cleaning)
    operators/  reusable DataFrame operators (latest delivery, rates, shares, top-k, box plots)
    sources/    readers and writers (Parquet tables, CSV exports, published tables)
    plans/      DataFrame -> DataFrame report and preparation steps
    ml/         model preparation, segmentation, classification and screening
    streaming/  Structured Streaming jobs over delivery and request streams
    jobs/       table-level entry points taking (spark, data_dir)
"""

__version__ = "0.1.0"
