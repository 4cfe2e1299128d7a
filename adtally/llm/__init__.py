"""Text corpus preparation for language model training: filtering, deduplication, search, web archives and packing."""
