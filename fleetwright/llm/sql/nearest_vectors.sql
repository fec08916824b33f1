WITH components AS (
    SELECT vec_id, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x, generate_subscripts(embedding, 1) AS axis
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, sum(query.x * other.x)::BIGINT AS score
    FROM components query JOIN components other USING (axis)
    WHERE query.vec_id % 100 = 0 AND query.vec_id <> other.vec_id GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
