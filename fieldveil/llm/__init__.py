"""Preparing text corpora for language-model training, each step as a Spark job."""
