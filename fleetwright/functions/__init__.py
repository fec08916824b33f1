"""Column expressions. All run in the JVM except the two UDFs in ``serialized`` and ``documents``."""
