"""Column expressions for rules, JSON, time, money and seeded random values. All run inside the JVM."""
