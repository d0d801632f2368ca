WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector])
      AND list_bool_or([x <> 0 FOR x IN vector])
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.node <> b.node
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reached (node, vec_id) AS (
    SELECT node, vec_id FROM vectors
    UNION
    SELECT other, vec_id FROM reached JOIN links USING (node)
)
SELECT vec_id, coalesce(links, 0) AS n_links, component_id,
       coalesce(vec_id = component_id, false) AS kept
FROM vectors
JOIN (SELECT node, min(vec_id) AS component_id FROM reached GROUP BY node) USING (node)
LEFT JOIN (SELECT node, count(*) AS links FROM links GROUP BY node) USING (node)
