"""Training-data operators over text tables: filtering, deduplication, counting, packing and search."""
