"""Binary storage for token ids with random access to individual documents.

Each document is compressed as a separate zstandard frame. Short documents have too little context
to compress well, so all frames share a dictionary trained on the token ids of short documents.
A store is a directory with this layout:

    dictionary.zstd   the shared compression dictionary
    shards/*.ids      documents sorted by document id; see `shards`
    index/            Parquet index with the file, offset and length of each document's frame
    manifest.json     the dictionary hash and totals; written last as the commit marker

Use `writer` to create a store and `reader` to open one.
"""
