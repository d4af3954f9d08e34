SELECT query.vec_id AS query_id, other.vec_id,
    list_inner_product(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
FROM embeddings query JOIN embeddings other ON query.vec_id != other.vec_id
WHERE query.vec_id % 20 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id) <= 20
