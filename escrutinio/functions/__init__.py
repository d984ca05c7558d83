"""Column expressions shared by the operators; all run inside the JVM except
``html_unescape``, which calls Python's HTML5 entity table on the rows that need it."""
