"""Align the output of two tokenizers on the same texts and count token ID co-occurrences.

`sides` encodes a chunk of texts, `links` aligns the two encodings, `runs` defines the compressed
format in which links are spilled, and `counting` implements the Spark job.
"""
