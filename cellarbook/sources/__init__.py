"""Reading feeds and landed files, and building the raw tables."""
