"""Column expressions that run entirely in the JVM and return the same result with ANSI mode on or off."""
