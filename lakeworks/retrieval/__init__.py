"""Document chunking, embeddings and similarity search for knowledge bases."""
