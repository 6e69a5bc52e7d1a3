"""Preparing text corpora for language-model training: language tags,
de-duplication, decontamination, privacy, quality rules, packing and
training-order files, each as a Spark job over whole tables."""
