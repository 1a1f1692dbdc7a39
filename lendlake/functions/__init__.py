"""Column expressions for amounts, times and binary payloads. All of them run inside the JVM."""
