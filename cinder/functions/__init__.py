"""Column expressions shared by the operators: text, JSON, Avro and rules."""
