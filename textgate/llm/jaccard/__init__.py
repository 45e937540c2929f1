"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. `join` deduplicates identical texts and uses `minhash` to compute a signature for each.
2. `forest` searches an LSH forest of the signatures and groups candidates into connected components.
3. `verify` computes the exact similarity of the candidates, which determines the final links.

Search and verification both run over bounded-size `tiles`, and neither materializes all pairs of a
group.
"""
