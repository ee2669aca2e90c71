"""Preparing text corpora for language-model training: deduplication, filtering, scoring,
mixing, tokenising and packing, each as a Spark job over a documents table."""
