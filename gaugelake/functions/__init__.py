"""Column expressions that run entirely in the JVM and never raise on malformed data."""
