"""Training-data preparation for language models: de-duplication, decontamination,
toxicity scoring, tokenisation, archives and sharding of large text tables."""
