"""Text and numeric column expressions. All of them run in the JVM."""
