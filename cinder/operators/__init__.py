"""Table operators: validation, profiling, features, models, text and graphs."""
