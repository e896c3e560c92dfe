"""Sales reports. Each takes a ``Star`` and reduces the fact table before any join or sort."""
