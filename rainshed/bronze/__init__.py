"""Bronze layer: raw documents are fetched, fingerprinted and stored unchanged, with lineage."""
