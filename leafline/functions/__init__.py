"""Column expressions for XML parsing and serialization, strings, type conversion, naming and UTC dates."""
