"""DataFrame -> DataFrame steps: cleaning, features and report tables."""
