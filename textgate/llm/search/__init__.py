"""Ranked lexical search: retrieve the top-k documents in a corpus for each query.

`terms` counts query term frequencies, `tree` searches a single block of documents, and `ranking`
is the Spark job.
"""
