SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM node_embeddings WHERE {{embedding_is_usable}}
