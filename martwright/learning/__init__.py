"""ML models trained on the star schema. Training is distributed, and model size is independent of data volume."""
