-- Whether an embedding row is of the model and version that a request names, if it names them.
coalesce(model, '') IN ('', embedding_model) AND coalesce(model_version, '') IN ('', embedding_version)
