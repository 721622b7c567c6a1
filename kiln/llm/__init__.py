"""Training-data operators over document corpora and embedding tables."""
