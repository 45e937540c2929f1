"""SQL fragments shared across queries."""

CLASSES = "('low', 'medium', 'high')"
UNNEST_CLASSES = "unnest(['low', 'medium', 'high'])"
NON_WHITESPACE_PATTERN = r"[^\s\x0B\x{85}\pZ]"


def has_content(text: str) -> str:
    """Build a predicate that checks that `text` is neither null nor blank."""
    return f"coalesce(regexp_matches({text}, '{NON_WHITESPACE_PATTERN}'), false)"


def contains_word(pattern: str) -> str:
    """Build a predicate for a whole-word match of `pattern`, a SQL expression, in the complaint."""
    boundary = r"[^\pL\pM\pN_]"
    return f"regexp_matches(patient_text_en, '(?i)(^|{boundary})(' || {pattern} || ')($|{boundary})')"


IS_VALID = f"urgency IN {CLASSES} AND {has_content('patient_text_en')}"
HAS_LABEL_TERM = contains_word("'low|medium|high'")
HAS_OWN_LABEL_TERM = " OR ".join(
    f"(urgency = {label} AND {contains_word(label)})"
    for label in ("'low'", "'medium'", "'high'")
)


def build_similarity_ctes(
    source_query: str = "SELECT row_pos, patient_text_en FROM complaints",
) -> str:
    """Build the `grams`, `vocabulary`, `weights`, `scores` and `nearest` CTEs.

    `source_query` must return (position, text) rows.
    """
    return f"""
    texts(row_pos, text) AS ({source_query}),
    words AS (
        SELECT row_pos,
               ' ' || unnest(regexp_extract_all(lower(text), '{NON_WHITESPACE_PATTERN}+')) || ' ' AS word
        FROM texts),
    starts AS (
        SELECT row_pos, word, n, unnest(range(1, length(word) - n + 2)) AS start
        FROM (SELECT *, unnest([3, 4, 5]) AS n FROM words)),
    grams AS MATERIALIZED (
        SELECT row_pos, substr(word, start, n) AS term, count(*) AS tf FROM starts GROUP BY ALL),
    vocabulary AS (
        SELECT term, count(*) AS df,
               ln((1 + (SELECT count(*) FROM texts)) / (1 + count(*))) + 1 AS idf
        FROM grams GROUP BY term HAVING count(*) >= 2),
    weights AS MATERIALIZED (
        SELECT row_pos, term,
               tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY row_pos)) AS weight
        FROM grams JOIN vocabulary USING (term)),
    scores AS MATERIALIZED (
        SELECT a.row_pos AS source_pos, b.row_pos AS neighbor_pos,
               least(sum(a.weight * b.weight), 1) AS similarity,
               round(sum(a.weight * b.weight), 9) AS compared
        FROM weights a JOIN weights b ON a.term = b.term AND a.row_pos < b.row_pos GROUP BY ALL),
    nearest AS (
        SELECT row_pos, coalesce(max(similarity), 0) AS similarity,
               coalesce(max(compared), 0) AS compared
        FROM texts LEFT JOIN (SELECT unnest([source_pos, neighbor_pos]) AS row_pos, * FROM scores)
            USING (row_pos)
        GROUP BY row_pos)"""


def build_component_cte(name: str, edges: str, nodes: str = "texts") -> str:
    """Build the connected components CTE `name(row_pos, root)`.

    `root` is the smallest position in each node's component.
    """
    return f"""
    {name}_edges AS MATERIALIZED (
        SELECT unnest([source_pos, neighbor_pos]) AS a, unnest([neighbor_pos, source_pos]) AS b
        FROM {edges}),
    {name}_reach(row_pos, root) AS (
        SELECT row_pos, row_pos FROM {nodes}
        UNION SELECT b, root FROM {name}_reach JOIN {name}_edges ON a = row_pos WHERE root < b),
    {name} AS MATERIALIZED (SELECT row_pos, min(root) AS root FROM {name}_reach GROUP BY row_pos)"""


CLUSTER_CTE = build_component_cte("clusters", "scores WHERE compared >= 0.9")
WITH_SIMILARITY = f"WITH RECURSIVE {build_similarity_ctes()}"
WITH_CLUSTERS = f"{WITH_SIMILARITY}, {CLUSTER_CTE}"

VERDICT_CTE = """
    verdicts AS (
        SELECT a AS source_pos, b AS neighbor_pos, count(DISTINCT review_id) AS reviews,
               first(verdict ORDER BY reviewed_at DESC, review_id DESC) AS verdict
        FROM (SELECT *, least(source_pos, neighbor_pos) AS a,
                        greatest(source_pos, neighbor_pos) AS b
              FROM pair_reviews)
        GROUP BY a, b)"""
DUPLICATE_GROUP_CTE = build_component_cte(
    "copy_groups",
    """verdicts WHERE verdict = 'copy' AND source_pos IN (SELECT row_pos FROM complaints)
                AND neighbor_pos IN (SELECT row_pos FROM complaints)""",
    nodes="complaints",
)

DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM request_log)"
BOUNDED_ENDPOINT = (
    "if(endpoint IN ('/predict', '/health', '/metrics'), endpoint, 'other')"
)
LATENCY_BOUNDS = "['5', '10', '25', '50', '100', '250', '500', '1000', '2500', '+Inf']"
