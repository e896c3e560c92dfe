"""The daily refresh pipeline and its stages: landing, cleaning, loading, modeling and the quality gate."""
