"""Build the clean layer from the raw layer: parse, validate, quarantine and deduplicate."""
