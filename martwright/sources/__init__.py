"""Source readers for the four entities and ingestion into the raw layer."""
