"""Operators for preparing text corpora for language-model training: safety
and language classifiers, exact and near deduplication, decontamination,
sharding, scoring, chat formatting, token files and sequence packing."""
