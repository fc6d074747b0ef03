"""Preparing text corpora for language-model training: near-duplicate search,
repeated-passage removal, page text, token files, licences, benchmark leaks,
packing, web archives and quality scores."""
