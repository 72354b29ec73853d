"""Column expressions for text, dates, money and email addresses. All of them run inside the JVM."""
