"""Preparing text corpora for language-model training: filtering, deduplication,
mixing, tokenisation, and finding personal data and secrets, as Spark jobs.

Every operator takes and returns DataFrames and works on whole texts. `queries`
holds one `(spark, tables_dir)` job per operator.
"""
