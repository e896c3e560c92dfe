"""Data quality: declarative expectations, standard suites, and the quality gate that data must pass to be served."""
