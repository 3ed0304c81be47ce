-- The five highest integer inner products of every fiftieth embedding with all the others.
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT
    asked.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY asked.vec_id ORDER BY list_inner_product(asked.vector, other.vector) DESC, other.vec_id
    )::INT AS rank,
    other.vec_id,
    list_inner_product(asked.vector, other.vector)::BIGINT AS score
FROM usable AS asked JOIN usable AS other ON asked.vec_id <> other.vec_id
WHERE asked.vec_id % 50 = 0
QUALIFY rank <= 5
