"""Operators that prepare text corpora, embeddings and chats for language-model training."""
