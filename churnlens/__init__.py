"""churnlens: customer churn and checkout clickstream analytics on Apache Spark.

Subpackages:
    functions  column expressions (spend bands, bot and mobile flags, CSV fields)
    sources    table readers, CSV ingest, sinks and the versioned usage table
    operators  versioning arithmetic, merges, spend reports, ROC AUC, top-k
    plans      end-to-end jobs, each a function of (spark, data_dir)
    streaming  Structured Streaming jobs for the fact load and usage corrections
"""
