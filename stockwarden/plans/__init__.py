"""Table dependencies and the builds that materialize the tables."""
