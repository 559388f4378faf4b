"""Preparing text corpora for training: filtering, duplicate removal, masking, sharding and packing."""
