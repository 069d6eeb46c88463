"""Preparation of text corpora for training language models: token counts,
quality scores, decontamination, URL filtering, exact and near duplicates,
licence scans, source mixing, token files and pseudonyms."""
