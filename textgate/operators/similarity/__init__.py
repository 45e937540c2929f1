"""Cosine similarity search over the distinct texts of a corpus.

The search has three stages:

1. `space` deduplicates the texts and fits the character n-gram vocabulary.
2. `blocking` assigns texts to blocks, so that only texts in the same block need to be compared.
3. `search` compares texts within each block, using `tiles` to split the work into bounded tasks.

`nearest` finds nearest neighbours with no similarity threshold, which blocking cannot guarantee.
`long_texts` and `hubs` cluster long texts, where a constant fraction of all pairs is similar.
The `near_duplicates`, `neighbors` and `clusters` modules map the results back to the records.
"""

from textgate.operators.similarity.space import SearchLimits, TextSpace, fit_text_space

NEAR_DUPLICATE_SIMILARITY = 0.90
TEMPLATE_SIMILARITY = 0.80

__all__ = [
    "NEAR_DUPLICATE_SIMILARITY",
    "TEMPLATE_SIMILARITY",
    "SearchLimits",
    "TextSpace",
    "fit_text_space",
]
