"""Jobs over stored tables: analyses, validation, loading, generation, suite."""
