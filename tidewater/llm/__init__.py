"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing and packing.

Every job is a function ``(spark, data_dir) -> DataFrame`` over Parquet tables; the operators
underneath take DataFrames and parameters. Text work runs in Arrow batches inside Spark tasks;
grouping, matching and ordering across documents are Spark shuffles.
"""
