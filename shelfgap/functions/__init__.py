"""Column expressions for prices, titles, labels and timestamps. All run natively in the JVM."""
