"""Column expressions: cleaning, parsing and lookups that run inside any DataFrame plan."""
