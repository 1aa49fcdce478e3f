WITH quantised AS (
    SELECT vec_id, [floor(256 * CAST(x AS double)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asker.vec_id AS query_id, other.vec_id,
        CAST(list_inner_product(asker.vector, other.vector) AS bigint) AS score
    FROM quantised asker JOIN quantised other ON asker.vec_id <> other.vec_id
    WHERE asker.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS integer) AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
