"""Operations on text corpora for model training: filtering, deduplication, mixing, packing, search."""
