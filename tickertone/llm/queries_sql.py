"""Brute-force reference implementations of corpus queries in DuckDB SQL. Suitable for small tables only."""

NEAR_DUPLICATE_VECTORS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda part: isfinite(part))) = len(embedding)
        AND len(list_filter(embedding, lambda part: part != 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id != other.vec_id
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), 0) >= 0.93
), reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT partner, reached FROM reachable JOIN links USING (vec_id) WHERE reached < partner
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(reached) AS component_id FROM reachable GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
"""
