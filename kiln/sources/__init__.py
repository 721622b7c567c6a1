"""Edges of the pipeline: raw feeds in, layer tables, CSV drops and warehouse
targets out."""
